"""Mix sources to target weights in fixed-length word blocks, using only Spark SQL.

1. Concatenate each source's documents and split them into blocks.
2. For each output shard, sample multinomial counts that determine how many slots each source fills.
3. Map each source's slots to its blocks with a new pseudorandom permutation for each pass over the
   source, so no block repeats until every block has been used.
4. Join slots to blocks by index.

Only sizes and positions are shuffled, and no source is funneled through a single task. All randomness
comes from seeded hashes, so results are deterministic across reruns, task retries and partitionings.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.corpus import (
    WORD_PATTERN,
    identity,
    repartition_small_corpus,
    replicate_documents,
    text_or_empty,
)
from martwright.operators.ordering import (
    RunningAggregate,
    add_running_aggregates_by_block,
    add_running_aggregates_by_range,
)
from martwright.session import get_shuffle_partitions
from martwright.storage.scratch import spilled

Weights = Mapping[str | None, float] | Sequence[float]

_SHUFFLE_ROUNDS = 24
_MIN_GUIDE_TABLE_SIZE = 256


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a weighted mix of sources.

    ``sources`` lists each ``source`` with its ``source_size``, ``weight`` and ``target``. ``spans`` has
    one row per document span in the output: its destination (``shard``, ``slot`` and ``offset`` within
    the slot) and its origin (``doc_id``, ``start`` word index and ``length``).
    """

    docs: DataFrame
    sources: DataFrame
    placed: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``copies`` per input row.

        ``taken`` counts the document's words in the output, and ``copies`` is how often its middle word is sampled.
        """
        usage_df = self._used().join(self.sources, "source_no")
        return usage_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "copies"
        )

    def documents(self) -> DataFrame:
        """Return the mix as whole documents, repeating each input row ``copies`` times with all its columns.

        Intended for consumers that do their own packing and shuffling. Null and duplicate ids are supported,
        but rows with the same id and text each get the rounded mean of their copy counts.
        """
        copy_counts = (
            self._used()
            .groupBy("identity")
            .agg(F.round(F.avg("copies")).cast("int").alias("copies"))
        )
        return replicate_documents(self.docs, copy_counts)

    def blocks(self) -> DataFrame:
        """Return the mix as blocks: one row of ``words`` per ``shard`` and ``slot``."""
        words = F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
        texts = self.docs.select(
            identity(), text_or_empty().alias("text")
        ).dropDuplicates(["identity"])
        span_list = F.collect_list(
            F.struct("shard", "slot", "offset", "start", "length")
        ).alias("stretches")
        slices_sql = "inline(transform(stretches, s -> (s.shard, s.slot, s.offset, slice(words, s.start + 1, s.length))))"
        return (
            self.spans.groupBy("identity", "source_no", "position")
            .agg(span_list)
            .join(texts, "identity")
            .select("stretches", F.explode(F.array(words)).alias("words"))
            .selectExpr(f"{slices_sql} as (shard, slot, offset, words)")
            .groupBy("shard", "slot")
            .agg(
                F.expr(
                    "flatten(sort_array(collect_list((offset, words))).words)"
                ).alias("words")
            )
        )

    def _used(self) -> DataFrame:
        usage_counts = self.spans.groupBy("source_no", "position").agg(
            F.sum("length").alias("taken"),
            F.expr("count_if(size div 2 between start and start + length - 1)").alias(
                "copies"
            ),
        )
        return self.placed.join(usage_counts, ["source_no", "position"], "left").fillna(
            0, ["taken", "copies"]
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_passes: float = 2.0,
    block_words: int = 512,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``doc_id``, ``source`` and ``text`` rows totaling ``budget`` times their word count.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence that is
    cycled over the sources in code point order. Each target is capped at ``max_passes`` times the source
    size, and the excess is redistributed by weight. Samples beyond a source's target are discarded and
    the last shard fills any shortfall, so every source meets its target to the nearest word.

    A null source is treated as a regular source and sorts last. Null or blank text has no words and is
    never sampled. Each row is a separate document, even if its id is null or duplicated.
    """
    if block_words < 1 or shard_blocks < 1 or budget < 0 or max_passes < 0:
        raise ValueError(
            "block_words and shard_blocks must be positive, and budget and max_passes not negative"
        )
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = spilled(
        repartition_small_corpus(docs).select(
            "doc_id", F.col("source").cast("string"), word_count, identity()
        )
    )
    sources = spilled(
        _with_slot_counts(
            _compute_targets(doc_sizes, weights, budget, max_passes),
            max_passes,
            block_words,
        )
    )
    doc_positions = spilled(_assign_word_positions(doc_sizes, sources, seed))
    slots = _assign_blocks_to_slots(
        _count_slots_per_shard(sources, shard_blocks, seed), sources, block_words, seed
    )
    spans = (
        _split_into_blocks(doc_positions, block_words)
        .join(slots, ["source_no", "block"])
        .withColumn("length", F.expr("least(length, words - offset)"))
        .filter("length > 0")
        .drop("words")
    )
    return MixPlan(docs, sources, doc_positions, spans)


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map an index through a keyed pseudorandom permutation of 0 to ``size - 1``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which needs no lookup table and
    works for any size: each round pairs up the indices, and a pseudorandom bit decides if a pair swaps.
    """

    def swap_or_not(current: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), size) - current, size)
        return F.when(
            F.xxhash64(key, round_number, F.greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("bigint"), swap_or_not
    )


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(0 <= value < math.inf for value in values):
        raise ValueError("weights must be given, finite and not negative")
    if not isinstance(weights, Mapping):
        return F.lit(list(map(float, values)))[
            (F.col("source_no") % len(values)).cast("int")
        ]
    weight_cases = (
        F.when(F.col("source").eqNullSafe(source), float(value))
        for source, value in weights.items()
    )
    return F.coalesce(*weight_cases, F.lit(0.0))


def _compute_targets(
    doc_sizes: DataFrame, weights: Weights, budget: float, max_passes: float
) -> DataFrame:
    """Compute each source's target word count: its weight times a shared scale factor, up to its cap.

    Sources hit their caps in order of size-to-weight ratio. Each source gives a candidate scale factor by
    assuming all earlier sources are capped. The largest candidate is correct, so no iteration is needed.
    """
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    numbered = add_running_aggregates_by_range(
        totals,
        [],
        [F.asc_nulls_last("source")],
        RunningAggregate("source_no", "sum", F.lit(1)),
    )
    weighted = spilled(numbered.withColumn("weight", _source_weight(weights)))
    word_budget = budget * weighted.agg(F.zeroifnull(F.sum("source_size"))).first()[0]
    running_totals = add_running_aggregates_by_range(
        weighted.filter("weight > 0"),
        [],
        [F.expr("source_size / weight"), "source_no"],
        RunningAggregate("size_before", "sum", F.col("source_size")),
        RunningAggregate("weight_after", "sum", F.col("weight"), after=True),
    )
    candidate_scale = (word_budget - max_passes * F.col("size_before")) / (
        F.col("weight") + F.col("weight_after")
    )
    scale = running_totals.agg(F.max(candidate_scale)).first()[0] or 0.0
    return weighted.withColumn(
        "target", F.least(max_passes * F.col("source_size"), scale * F.col("weight"))
    )


def _with_slot_counts(
    sources: DataFrame, max_passes: float, block_words: int
) -> DataFrame:
    """Add each source's integer word ``quota``, its ``blocks`` per pass and the ``slots`` needed for the quota."""
    quota = F.least(
        F.round("target").cast("bigint"), F.floor(max_passes * F.col("source_size"))
    )
    remainder_slots_sql = f"(quota % source_size + {block_words - 1}) div {block_words}"
    return sources.select("*", quota.alias("quota")).selectExpr(
        "*",
        f"(source_size + {block_words - 1}) div {block_words} as blocks",
        f"if(quota = 0, 0, quota div source_size * blocks + {remainder_slots_sql}) as slots",
    )


def _assign_word_positions(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Assign each non-empty document a ``position``: its word offset within its shuffled source.

    A source with n documents is hashed into sqrt(n) buckets, whose running sums are computed separately.
    Documents with no words get hash-distributed negative positions that never match in a join.
    """
    source_lookup = sources.selectExpr(
        "source as name", "source_no", "ceil(sqrt(documents)) as piles"
    )
    bucketed = doc_sizes.join(
        source_lookup, F.col("source").eqNullSafe(F.col("name"))
    ).selectExpr(
        "doc_id",
        "identity",
        "size",
        "source_no",
        f"xxhash64(identity, {seed}L) as draw",
        "pmod(draw, piles) as pile",
    )
    word_offset = RunningAggregate("position", "sum", F.col("size"))
    return add_running_aggregates_by_block(
        bucketed, ["source_no"], "pile", ["draw", "identity"], word_offset
    ).selectExpr(
        "doc_id",
        "identity",
        "size",
        "source_no",
        "if(size > 0, position, draw | shiftleft(1L, 63)) as position",
    )


def _split_into_blocks(doc_positions: DataFrame, block_words: int) -> DataFrame:
    """Split documents at block boundaries, giving each span's document ``start``, block ``offset`` and ``length``."""
    block_range_sql = (
        f"sequence(position div {block_words}, (position + size - 1) div {block_words})"
    )
    return (
        doc_positions.filter("size > 0")
        .selectExpr("*", f"explode({block_range_sql}) as block")
        .selectExpr(
            "*",
            f"greatest(block * {block_words} - position, 0) as start",
            f"greatest(position - block * {block_words}, 0) as offset",
            f"least(size - start, {block_words} - offset) as length",
        )
    )


def _count_slots_per_shard(
    sources: DataFrame, shard_blocks: int, seed: int
) -> DataFrame:
    """Count each source's sampled slots in each shard (``drawn``) and in all earlier shards (``before``).

    Each source owns an integer range proportional to its slot count, and each slot in a shard samples one
    value with replacement. A guide table mapping value buckets to sources turns this into an equi-join.
    """
    active_sources = sources.filter("slots > 0").select("source_no", "slots")
    total_slots, num_sources = active_sources.agg(
        F.zeroifnull(F.sum("slots")), F.count("*")
    ).first()
    bucket_width = total_slots // max(num_sources, _MIN_GUIDE_TABLE_SIZE) + 1
    last_shard = max(total_slots - 1, 0) // shard_blocks
    guide_table = add_running_aggregates_by_range(
        active_sources,
        [],
        ["source_no"],
        RunningAggregate("first", "sum", F.col("slots")),
    ).selectExpr(
        "*",
        f"explode(sequence(first div {bucket_width}, (first + slots - 1) div {bucket_width})) as cell",
    )
    spark = sources.sparkSession
    samples = (
        spark.range(
            0,
            total_slots,
            numPartitions=min(get_shuffle_partitions(spark), last_shard + 1),
        )
        .selectExpr(
            f"id div {shard_blocks} as shard",
            f"pmod(xxhash64(id, {seed}L), {max(total_slots, 1)}) as ticket",
            f"ticket div {bucket_width} as cell",
        )
        .join(spilled(guide_table), "cell")
        .filter("ticket between first and first + slots - 1")
        .selectExpr("source_no", "shard", "1L as drawn")
    )
    slot_counts = (
        samples.union(active_sources.selectExpr("source_no", f"{last_shard}L", "slots"))
        .groupBy("source_no", "shard")
        .agg(F.sum("drawn").alias("drawn"))
        .withColumn("stretch", F.expr(f"shard div {math.isqrt(last_shard) + 1}"))
    )
    preceding_slots = RunningAggregate("before", "sum", F.col("drawn"))
    return add_running_aggregates_by_block(
        spilled(slot_counts), ["source_no"], "stretch", ["shard"], preceding_slots
    )


def _assign_blocks_to_slots(
    slot_counts: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Assign each ``slot`` of each ``shard`` a source ``block`` and the number of ``words`` to take from it.

    A source's partial block comes last in each pass, and its final slot is truncated to meet the target.
    """
    index_in_pass = F.col("place")
    full_blocks = F.col("full_blocks")
    block = F.when(
        index_in_pass < full_blocks,
        permute_index(index_in_pass, full_blocks, F.col("key")),
    ).otherwise(index_in_pass)
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("key", "place"), "source_no", "turn"
    )
    return (
        slot_counts.join(
            sources.select("source_no", "source_size", "quota", "blocks", "slots"),
            "source_no",
        )
        .filter("before < slots")
        .repartition(get_shuffle_partitions(slot_counts.sparkSession), "shard")
        .selectExpr(
            "*", "explode(sequence(before, least(before + drawn, slots) - 1)) as turn"
        )
        .selectExpr(
            "*",
            "turn div blocks as pass",
            "turn % blocks as place",
            f"source_size div {block_words} as full_blocks",
            f"xxhash64(source_no, pass, {seed}L) as key",
            f"least(least(quota - pass * source_size, source_size) - place * {block_words}, {block_words}) as words",
        )
        .select(
            "shard",
            (F.row_number().over(shard_window) - 1).alias("slot"),
            "source_no",
            block.alias("block"),
            "words",
        )
    )
