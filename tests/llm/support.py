"""Small test corpora and shared helpers. All text is synthetic."""

import os
import random
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martwright.frames import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    bits bucket cell component_id content copies count fingerprint hash identity ids keep_id kept node position
    row rule score size verdict
""".split()


def generate_text(
    seed: int, num_words: int, syllables: str = "th er on an re he in ed nd ha"
) -> str:
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = (
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choice([*[""] * 12, ",", ".", ".\n"]) for word in words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "one"),
    (5, "Ünïcode 😀 and\x00nul\u00a0space"),
    (6, generate_text(6, 70_000)),
    (7, "x" * 20_000),
    (8, "said twice over"),
    (8, "said twice over"),
    (None, "a text without an id"),
    (-(2**62), "the least id"),
]


def documents(spark: SparkSession, rows, extra_schema: str = "") -> DataFrame:
    return create_literal_df(
        spark, rows, f"doc_id bigint, text string{extra_schema and ', ' + extra_schema}"
    )


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns that could break an operator: its internal column names, and a map column with a dotted name."""
    return docs.withColumns(
        {
            **{name: F.lit(name) for name in CONFLICTING_COLUMNS},
            "a.b": F.create_map(F.lit(1), F.lit(2)),
        }
    )


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Encode the full text directly with the tokenizers library and append end-of-document token id 0."""
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 0]


def min_reachable_ids(ids: list, is_linked) -> list:
    """Return the minimum non-null id in each row's connected component, with edges given by ``is_linked(row, other)``."""
    min_ids, unvisited = [None] * len(ids), set(range(len(ids)))
    while unvisited:
        component = [unvisited.pop()]
        for row in component:
            neighbours = {other for other in unvisited if is_linked(row, other)}
            unvisited -= neighbours
            component += neighbours
        for row in component:
            min_ids[row] = min(
                (ids[member] for member in component if ids[member] is not None),
                default=None,
            )
    return min_ids


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
