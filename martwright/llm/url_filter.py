"""URL allowlist and blocklist filtering with a trie over reversed host labels and path segments."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.batches import Batches, broadcast, map_batches
from martwright.llm.corpus import lower_ascii
from martwright.storage.scratch import spilled

Verdict = Literal["allow", "block"]

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_VERDICT_SCHEMA = "page_id bigint, host string, path string, rule string, verdict string, precedence bigint"


class Rule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Verdict
    host: str
    path: str = ""

    @property
    def precedence(self) -> int:
        """Sort key that prefers the longer rule, then the longer host, then block over allow."""
        return (
            (len(self.host) + len(self.path)) << 32
            | len(self.host) << 1
            | (self.verdict == "block")
        )


def parse_rules(lines: Iterable[str]) -> Iterator[Rule]:
    """Parse rules from lines such as ``block example.org/ads/``, skipping blank lines and ``#`` comments."""
    for line in map(str.strip, lines):
        if line and not line.startswith("#"):
            verdict, target = line.split()
            host, slash, path = target.partition("/")
            yield Rule(verdict, host, slash + path)


@dataclass(slots=True)
class _TrieNode:
    # Path segment keys include a trailing slash so they cannot collide with host labels.
    children: dict = field(default_factory=dict)
    # Rules ending at this node, keyed by the length and then the text of the suffix after their last slash.
    rules: dict | None = None


class RuleTrie:
    """Finds the highest-precedence rule for a URL. Lookup time depends on the URL, not the number of rules."""

    def __init__(self, rules: Iterable[Rule]):
        self._root = _TrieNode()
        for rule in rules:
            if (
                rule.verdict not in ("allow", "block")
                or not rule.host
                or "/" in rule.host
            ):
                raise ValueError(f"not a valid rule: {rule}")
            rule = rule._replace(host=rule.host.encode().lower().decode())
            *segments, suffix = rule.path.split("/")
            node = self._root
            for key in (
                *reversed(rule.host.split(".")),
                *(f"{segment}/" for segment in segments),
            ):
                node = node.children.setdefault(key, _TrieNode())
            node.rules = node.rules or {}
            rules_by_suffix = node.rules.setdefault(len(suffix), {})
            rules_by_suffix[suffix] = max(
                rule, rules_by_suffix.get(suffix, rule), key=Rule.precedence.fget
            )

    def match(self, host: str, path: str) -> Rule | None:
        return max(
            self._fitting(host, path.split("/")), key=Rule.precedence.fget, default=None
        )

    def _fitting(self, host: str, segments: list[str]) -> Iterator[Rule]:
        domain_node = self._root
        for label in reversed(host.split(".")):
            if (domain_node := domain_node.children.get(label)) is None:
                return
            node = domain_node
            for segment in segments:
                for length, rules in (node.rules or {}).items():
                    if rule := rules.get(segment[:length]):
                        yield rule
                if (node := node.children.get(f"{segment}/")) is None:
                    break


def classify_urls(
    pages_df: DataFrame,
    rules: Iterable[Rule],
    *,
    default: Verdict = "allow",
    rules_per_trie: int = 250_000,
) -> DataFrame:
    """Return the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each ``(page_id, url)`` row.

    The host extends from the first ``://`` to the next ``/``, ``?``, ``#`` or end of string, with A-Z
    lowercased and any user info or port retained. The path continues to the next ``?``, ``#`` or end of
    string. Both are empty if the URL is null or has no ``://``. Unmatched rows get a null rule and the
    default verdict. Rows are classified independently, including those with null or duplicate ids.

    Each broadcast trie holds at most ``rules_per_trie`` rules. Longer lists are split into chunks, with
    one pass over the URLs per chunk. Chunking does not affect the result.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    classified_df = pages_df.select(
        F.col("page_id").cast("bigint"),
        lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        F.lit(None).cast("string").alias("rule"),
        F.lit(default).alias("verdict"),
        F.lit(-1).cast("bigint").alias("precedence"),
    )
    rule_iter = iter(rules)
    for i, chunk in enumerate(
        iter(lambda: list(islice(rule_iter, rules_per_trie)), [])
    ):
        classified_df = _apply_rule_overrides(
            spilled(classified_df) if i else classified_df, RuleTrie(chunk)
        )
    return classified_df.drop("precedence")


def _apply_rule_overrides(classified_df: DataFrame, trie: RuleTrie) -> DataFrame:
    """Override existing verdicts wherever the trie has a matching rule with higher precedence."""
    trie_bc = broadcast(classified_df.sparkSession, trie)

    def classify_batches(batches: Batches) -> Iterator[list]:
        for batch in batches:
            hosts, paths, rule_names, verdicts, precedences = (
                column.to_pylist() for column in batch.columns[1:]
            )
            for i, rule in enumerate(map(trie_bc.value.match, hosts, paths)):
                if rule and rule.precedence > precedences[i]:
                    rule_names[i], verdicts[i], precedences[i] = (
                        rule.host + rule.path,
                        rule.verdict,
                        rule.precedence,
                    )
            yield [*batch.columns[:3], rule_names, verdicts, precedences]

    return map_batches(classified_df, classify_batches, _VERDICT_SCHEMA)
