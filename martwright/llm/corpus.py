"""Column expressions and DataFrame helpers shared by the corpus operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.frames import estimate_size_bytes, count_input_files
from martwright.sources.staged import table_path
from martwright.storage.scratch import spilled

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MIN_TASK_BYTES = 1 << 20
_MAX_REPARTITION_TASK_BYTES = 64 << 20
# Maximum number of 64-bit cells in the id bitmap, regardless of the number of ids.
_SIEVE_CELLS = 1 << 20


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a Parquet table, such as ``documents``, from a source directory."""
    return spark.read.parquet(table_path(source, name))


def repartition_small_corpus(docs: DataFrame) -> DataFrame:
    """Repartition a small corpus that has too few files to use the available cores. Otherwise return it as is."""
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(docs)
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    if size_bytes > num_cores * _MAX_REPARTITION_TASK_BYTES or num_partitions <= max(
        count_input_files(docs), 1
    ):
        return docs
    return docs.repartition(num_partitions)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def identity() -> Column:
    """Build a composite key that distinguishes rows by id and text, even when ids are null or duplicated.

    The key sorts by id, nulls last.
    """
    text_hash = F.xxhash64(text_or_empty()).alias("text_hash")
    return F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", text_hash).alias(
        "identity"
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    # translate() is much slower than lower(), which gives the same result for pure ASCII.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def sample_by_id(df: DataFrame, max_rows: int, key: str = "doc_id") -> DataFrame:
    """Sample up to ``max_rows`` rows with the smallest key hashes. The result is independent of partitioning.

    A hash threshold first reduces the input to a small multiple of ``max_rows``, however many tasks read it.
    """
    fraction = 4 * (max_rows + 10) / max(df.count(), 1)
    candidates = df.filter(F.xxhash64(key) <= (fraction - 0.5) * 2.0**64)
    return candidates.orderBy(F.xxhash64(key), *df.columns).limit(max_rows)


def sample_texts(docs: DataFrame, max_docs: int) -> DataFrame:
    """Sample ``doc_id`` and ``text`` for up to ``max_docs`` documents, without shuffling unsampled texts."""
    return attach_texts(sample_by_id(docs.select("doc_id"), max_docs), docs)


def attach_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Join one ``text`` to each row of a ``sample_by_id`` result, taking the minimum if an id has several."""
    joined_df = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sample.distinct()), "doc_id"
    )
    return joined_df.groupBy(*sample.columns).agg(F.min("text").alias("text"))


def split_by_id_bitmap(
    docs: DataFrame, ids_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the documents, without shuffling them, into those definitely not in ``ids_df`` and possible matches.

    The ids are hashed into a fixed-size bitmap, so the possible matches include a few false positives.
    The rate rises once there are tens of millions of ids, which affects performance but not correctness.
    """
    cell, bit = _bitmap_position(_SIEVE_CELLS)
    bitmap = F.broadcast(
        ids_df.groupBy(cell.alias("cell")).agg(F.bit_or(bit).alias("bits"))
    )
    might_contain = (bitmap["cell"] == cell) & (bitmap["bits"].bitwiseAND(bit) != 0)
    return docs.join(bitmap, might_contain, "left_anti"), docs.join(
        bitmap, might_contain, "left_semi"
    )


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the documents whose ``identity`` is not in ``exclusions``, preserving all columns."""
    exclusions = spilled(exclusions.select("identity"))
    unmatched, candidates = split_by_id_bitmap(
        docs, exclusions.select("identity.doc_id")
    )
    return unmatched.union(
        candidates.join(exclusions, identity() == exclusions["identity"], "left_anti")
    )


def replicate_documents(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Repeat each document ``copies`` times, preserving all columns. ``counts`` must cover every ``identity``.

    As in ``split_by_id_bitmap``, ids are hashed into bitmaps of a fixed total size, one per copy count.
    Only documents that match several bitmaps are shuffled to look up their count.
    """
    counts = spilled(counts).select("identity", "identity.doc_id", "copies")
    copy_counts = range((counts.agg(F.max("copies")).first()[0] or 0) + 1)
    cell, bit = _bitmap_position(max(_SIEVE_CELLS // len(copy_counts), 1))
    bitmaps = F.array(
        [F.bit_or(F.when(F.col("copies") == n, bit).otherwise(0)) for n in copy_counts]
    )
    bitmaps_df = F.broadcast(
        counts.groupBy(cell.alias("cell")).agg(bitmaps.alias("bitmaps"))
    )
    candidate_counts = F.filter(
        F.lit(list(copy_counts)), lambda n: F.col("bitmaps")[n].bitwiseAND(bit) != 0
    )
    keyed_df = docs.select(
        "doc_id", identity(), F.struct("*").alias("row"), cell.alias("cell")
    )
    keyed_df = keyed_df.join(bitmaps_df, "cell").select(
        "identity", "row", candidate_counts.alias("possible")
    )
    resolved = keyed_df.filter("size(possible) = 1").selectExpr(
        "row", "possible[0] as copies"
    )
    ambiguous = (
        keyed_df.filter("size(possible) > 1")
        .join(counts, "identity")
        .select("row", "copies")
    )
    return (
        resolved.union(ambiguous)
        .select("row", F.expr("explode(array_repeat(0, copies))"))
        .select("row.*")
    )


def _bitmap_position(cells: int) -> tuple[Column, Column]:
    """Return the bitmap cell index and bit mask for ``doc_id``.

    Each block of 64 consecutive ids shares a cell, so dense ids use few cells and rarely collide.
    """
    id_block_hash = "xxhash64(shiftright(bigint(doc_id), 6))"
    return F.expr(f"pmod(shiftright({id_block_hash}, 6), {cells})"), F.expr(
        f"shiftleft(1L, int(({id_block_hash} ^ nvl(doc_id, 0)) & 63))"
    )
