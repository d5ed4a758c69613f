"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the source directory. All
stages except the last preserve the input columns. Null text is treated as an empty string
throughout, and empty input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession

from martwright.llm.corpus import read_table
from martwright.llm.exact_dedup import drop_exact_duplicates
from martwright.llm.quality import drop_low_quality
from martwright.llm.queries import (
    build_default_mix,
    build_default_packing,
    train_default_quality_model,
)
from martwright.llm.simhash import drop_near_duplicates
from martwright.storage.scratch import release_spilled, spilled


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the source's labels. Keep all if there are no labels."""
    return drop_low_quality(docs, train_default_quality_model(spark, sf_dir))


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the row with the smallest id."""
    return drop_exact_duplicates(docs, fold_case=True)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents linked by a SimHash Hamming distance of at most 3 and keep each cluster's smallest id."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears 0-2 times, with its full text and original id."""
    return build_default_mix(docs).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the chunks into 2,048-token sequences."""
    return build_default_packing(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", dedup_exact),
    ("simhash_near_dedup", dedup_near),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source's documents.

    Each stage's output is written as Parquet to shared scratch space and deleted once the next one is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = spilled(stage(spark, docs, sf_dir))
        if stage_index:
            release_spilled(previous_docs)
    return docs
