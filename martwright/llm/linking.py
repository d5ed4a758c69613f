"""Shared utilities for near-duplicate search: size-bounded tiling and connected components.

A search assigns each distinct item (a ``node``) to a few buckets and looks for links within each one.
Tasks do not emit the matching pairs. Each emits a spanning forest of the links it found, which
preserves connectivity and has fewer edges than the task has input rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.batches import Batches, find_run_starts
from martwright.operators.components import connected_components
from martwright.operators.joins import lookup_join
from martwright.storage.scratch import spilled


class Tiling:
    """Partitions postings of ``bucket`` and ``node`` so that each pair in a bucket is compared in one ``tile``.

    A bucket with more than ``tile_rows`` rows is hash-partitioned into parts of about that size. Each
    pair of parts forms a tile, as does each part on its own. ``extra_rows`` is the number of replicated
    postings this requires, or None if no bucket is oversized.

    Postings may have a ``clique`` column identifying nodes already known to be linked to each other.
    The largest clique in a bucket gets separate parts, which are paired only with parts outside that
    clique, so its cost is at most linear in its size.
    """

    def __init__(self, postings: DataFrame, tile_rows: int):
        self._postings = postings
        if "clique" in postings.columns:
            largest_clique = "max(if(clique is null, null, (count, clique)))"
            grouped = postings.groupBy("bucket", "clique").count().groupBy("bucket")
            agg_exprs = (
                "sum(count) as size",
                f"{largest_clique}.clique as crowd",
                f"zeroifnull({largest_clique}.count) as crowd_size",
            )
            self._in_crowd = "clique = crowd"
        else:
            grouped = postings.groupBy("bucket")
            agg_exprs = ("count(*) as size", "0L as crowd_size")
            self._in_crowd = "false"
        self._crowded = spilled(
            grouped.agg(*map(F.expr, agg_exprs))
            .filter(F.col("size") > tile_rows)
            .withColumn(
                "parts", F.expr(f"greatest(ceil((size - crowd_size) / {tile_rows}), 1)")
            )
            .withColumn("crowd_parts", F.ceil(F.col("crowd_size") / tile_rows))
        )
        extra_rows_expr = (
            "size * (parts - 1D) + double(size - crowd_size) * crowd_parts"
        )
        self.extra_rows = self._crowded.selectExpr(f"sum({extra_rows_expr})").first()[0]

    def rows(self) -> DataFrame:
        """Return the postings partitioned and sorted by bucket and tile.

        Two postings in a tile are compared if their ``side`` values sum to 0.
        """
        if self.extra_rows is None:
            tiled_df = self._postings.selectExpr("*", "0L as tile", "0Y as side")
        else:
            in_clique = self._in_crowd
            node_hash = "xxhash64(node)"
            tiled_df = (
                lookup_join(self._postings, self._crowded, ["bucket"])
                .fillna({"parts": 1, "crowd_parts": 0})
                .withColumn(
                    "part",
                    F.expr(
                        f"if({in_clique}, parts + pmod({node_hash}, crowd_parts), pmod({node_hash}, parts))"
                    ),
                )
                .withColumn(
                    "other",
                    F.expr(
                        f"explode(sequence(0, parts + if({in_clique}, 0, crowd_parts) - 1))"
                    ),
                )
                .selectExpr(
                    *self._postings.columns,
                    "least(part, other) * (parts + crowd_parts) + greatest(part, other) as tile",
                    "cast(sign(part - other) as tinyint) as side",
                )
            )
        return by_tile(tiled_df)


def by_tile(df: DataFrame) -> DataFrame:
    """Repartition and sort by ``bucket`` and ``tile``, so that each tile is contiguous within one partition."""
    return df.repartition("bucket", "tile").sortWithinPartitions("bucket", "tile")


def iter_complete_tiles(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch the rows of a ``Tiling`` on tile boundaries, yielding each batch with its tile offsets."""
    pending = None
    for batch in filter(len, batches):
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        tile_starts = find_run_starts(
            combined["bucket"].to_numpy(), combined["tile"].to_numpy()
        )
        pending = combined.slice(tile_starts[-1])
        if len(tile_starts) > 1:
            yield combined.slice(0, tile_starts[-1]), tile_starts
    if pending is not None:
        yield pending, np.array([0, len(pending)])


class UnionFind:
    """Vectorized union-find over the nodes in a batch of rows."""

    def __init__(self, row_nodes: np.ndarray):
        self.nodes, self.node_of_row = np.unique(row_nodes, return_inverse=True)
        self._roots = np.arange(len(self.nodes))

    def link(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        edge_roots = self._roots[self.node_of_row[np.stack([left_rows, right_rows])]]
        while (edge_roots := edge_roots[:, edge_roots[0] != edge_roots[1]]).size:
            np.minimum.at(self._roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents
            edge_roots = self._roots[edge_roots]

    def roots(self) -> np.ndarray:
        """Return, for each of ``nodes``, the smallest node in its connected component."""
        return self.nodes[self._roots]


def assign_component_ids(nodes: DataFrame, forests: DataFrame) -> DataFrame:
    """Assign each linked ``node`` the minimum ``least_id`` in its connected component as ``component_id``.

    ``forests`` holds the ``node`` to ``root`` edges emitted by the search tasks.
    """
    star_edges = connected_components(forests.selectExpr("node as a", "root as b"))
    members = star_edges.union(star_edges.selectExpr("root as node", "root").distinct())
    members = spilled(members.join(nodes.select("node", "least_id"), "node"))
    component_ids = members.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return lookup_join(members, component_ids, ["root"], "inner").select(
        "node", "component_id"
    )
