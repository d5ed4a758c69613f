"""Predefined jobs that each apply one operator to a full table in a source directory and return per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.corpus import read_table
from martwright.llm.embedding_dedup import find_near_duplicate_vectors
from martwright.llm.exact_dedup import find_exact_duplicates
from martwright.llm.language_id import identify_languages, train_language_model
from martwright.llm.mixing import MixPlan, mix_sources
from martwright.llm.packing import pack_documents
from martwright.llm.quality import QualityModel, score_quality, train_quality_model
from martwright.llm.simhash import find_near_duplicates
from martwright.llm.token_store import write_token_store
from martwright.llm.tokenizing import TextEncoder, get_tokenizer_path
from martwright.llm.url_filter import Rule, classify_urls
from martwright.storage.scratch import new_scratch_path

__all__ = [
    "best_fit_packing",
    "embedding_near_dedup",
    "exact_dedup",
    "language_predictions",
    "quality_scores",
    "simhash_near_dedup",
    "source_mixing",
    "token_output",
    "url_verdicts",
]

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def embedding_near_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Return each embedding's match count at cosine similarity >= 0.9, connected component and keep flag."""
    return find_near_duplicate_vectors(
        read_table(spark, source, "embeddings"), min_cosine=0.9
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each page's host, path, matching rule and verdict."""
    return classify_urls(read_table(spark, source, "pages"), URL_RULES)


def simhash_near_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its connected component at Hamming distance <= 3."""
    clustered = find_near_duplicates(
        read_table(spark, source, "documents"), shingle_words=3, max_distance=3
    )
    return clustered.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_output(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read back each one's start offset, token count and checksum."""
    encoder = TextEncoder(get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    store = write_token_store(
        read_table(spark, source, "documents"),
        encoder,
        output or new_scratch_path(spark, "tokens"),
    )
    return store.read().selectExpr(
        "doc_id", "start", "length(ids) div 4 as n_tokens", "crc32(ids) as ids_crc32"
    )


def best_fit_packing(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece with its checksum and its position in a 2,048-token sequence."""
    return build_default_packing(
        read_table(spark, source, "documents"), tokenizer_dir
    ).drop("ids")


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    docs = read_table(spark, source, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def exact_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case and keeping the largest id."""
    return find_exact_duplicates(
        read_table(spark, source, "documents"), keep="largest", fold_case=True
    )


def source_mixing(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words the default mix samples from each document, with its source's size and target."""
    return build_default_mix(read_table(spark, source, "documents")).usage()


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality with a model trained without the holdout set's labels."""
    scored = score_quality(
        read_table(spark, source, "documents"),
        train_default_quality_model(spark, source),
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def held_out() -> Column:
    """Return a predicate for the holdout set, the third of documents excluded from training. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_default_quality_model(spark: SparkSession, source: str) -> QualityModel:
    """Train the quality classifier on the source's ``documents`` and ``labels``, excluding the holdout set."""
    labels = read_table(spark, source, "labels").filter(~held_out())
    return train_quality_model(read_table(spark, source, "documents"), labels)


def build_default_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the input word count, cycling weights 3, 1 and 2, with at most two passes per source."""
    return mix_sources(docs, (3, 1, 2), budget=1.5, max_passes=2)


def build_default_packing(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 2,048 word-level tokens and return the pieces with token id checksums."""
    pieces = pack_documents(
        docs,
        TextEncoder(get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)),
        capacity=2048,
    )
    return pieces.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) as ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )
