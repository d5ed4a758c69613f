"""Exact deduplication: group by a 128-bit content hash, then compare the bytes within each group.

Only ids and hashes are shuffled for the full corpus. Texts are shuffled only if their hash is duplicated,
and map-side aggregation first reduces each task's copies to one, so heavy duplication does not cause skew.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.corpus import (
    lower_ascii,
    repartition_small_corpus,
    split_by_id_bitmap,
    text_or_empty,
)
from martwright.operators.joins import lookup_join
from martwright.storage.scratch import spilled

KeepPolicy = Literal["smallest", "largest"]


def find_exact_duplicates(
    docs: DataFrame,
    *,
    keep: KeepPolicy = "smallest",
    fold_case: bool = False,
    hash_bits: int = 128
) -> DataFrame:
    """For each row of ``doc_id`` and ``text``, identify which document with the same text to keep.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, whose leading
    ``hash_bits`` bits are the grouping key. The result does not depend on ``hash_bits``, because hash
    collisions are resolved by comparing bytes. ``fold_case`` lowercases A-Z first.

    Null and empty texts are treated as equal. Duplicate rows all count towards ``group_size`` and get
    the same result. A null id is kept only if its group has no non-null id.
    """
    keep_agg = {"smallest": F.min, "largest": F.max}[keep]
    agg_exprs = [keep_agg("doc_id").alias("keep_id"), F.count("*").alias("group_size")]
    content = _content_bytes(fold_case)
    hashed_df = _hash_documents(docs, content, hash_bits)

    _, candidates = split_by_id_bitmap(docs, _find_ids_with_duplicate_hash(hashed_df))
    candidates = candidates.select(
        "doc_id", content.alias("content"), *_hash_columns(content, hash_bits)
    )
    content_groups = candidates.groupBy("hash", "content").agg(*agg_exprs)
    hash_groups = spilled(
        content_groups.groupBy("hash")
        .agg(
            F.count("*").alias("texts"),
            F.min("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
        )
        .filter("group_size > 1")
    )
    results = _select_dedup_results(
        lookup_join(hashed_df, hash_groups, ["hash"]).filter(
            "texts is null or texts = 1"
        )
    )

    colliding_hashes = hash_groups.filter("texts > 1").select("hash")
    if colliding_hashes.isEmpty():
        return results
    colliding_docs = lookup_join(candidates, colliding_hashes, ["hash"], "inner")
    content_groups = colliding_docs.groupBy("content").agg(*agg_exprs)
    return results.union(
        _select_dedup_results(
            lookup_join(colliding_docs, content_groups, ["content"], "inner")
        )
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    keep: KeepPolicy = "smallest",
    fold_case: bool = False,
    hash_bits: int = 128
) -> DataFrame:
    """Keep one row per ``find_exact_duplicates`` group, with all columns. Identical rows are also deduplicated."""
    content = _content_bytes(fold_case)
    unique_docs, candidates = split_by_id_bitmap(
        docs, _find_ids_with_duplicate_hash(_hash_documents(docs, content, hash_bits))
    )
    keep_expr = {
        "smallest": "min_by(row, (row.doc_id is null, row.doc_id))",
        "largest": "max_by(row, (row.doc_id is not null, row.doc_id))",
    }[keep]
    deduplicated = (
        candidates.select(
            F.struct("*").alias("row"),
            content.alias("content"),
            *_hash_columns(content, hash_bits)
        )
        .groupBy("hash", "content")
        .agg(F.expr(keep_expr).alias("row"))
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _content_bytes(fold_case: bool) -> Column:
    return (lower_ascii(text_or_empty()) if fold_case else text_or_empty()).cast(
        "binary"
    )


def _hash_columns(content: Column, hash_bits: int) -> list[Column]:
    digest = F.sha2(content, 256)
    return [
        F.unhex(F.substring(digest, 1, hash_bits // 4)).alias("hash"),
        F.unhex(digest).alias("sha256"),
    ]


def _hash_documents(docs: DataFrame, content: Column, hash_bits: int) -> DataFrame:
    return spilled(
        repartition_small_corpus(docs).select(
            "doc_id", *_hash_columns(content, hash_bits)
        )
    )


def _find_ids_with_duplicate_hash(hashed_df: DataFrame) -> DataFrame:
    duplicate_hashes = spilled(
        hashed_df.groupBy("hash").count().filter("count > 1").select("hash")
    )
    return spilled(
        lookup_join(
            hashed_df.select("doc_id", "hash"), duplicate_hashes, ["hash"], "inner"
        ).select("doc_id")
    )


def _select_dedup_results(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) as keep_id",
        "coalesce(group_size, 1L) as group_size",
        "keep_id is null or keep_id <=> doc_id as kept",
        "lower(hex(sha256)) as text_sha256",
    )
