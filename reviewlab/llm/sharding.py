"""Assign rows to shards on a consistent-hash ring with bounded loads.

Keys are hashed onto a ring cut into cells, and each shard owns the cells
behind its virtual nodes. A shard takes its cells until it is full; what
overflows continues clockwise to the next shard with room. Only the cells'
byte totals reach the driver, and their number is a parameter.
"""

from __future__ import annotations

import bisect
from dataclasses import dataclass

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlab.llm.storage import stored

PLAN_SCHEMA = "cell long, from_bytes long, to_bytes long, shard int, segment int"


@dataclass(frozen=True)
class Segment:
    """The part of a cell, by running bytes, that one shard takes."""

    cell: int
    from_bytes: int
    to_bytes: int
    shard: int


def shard_ring(n_shards: int, virtual_nodes: int, n_cells: int) -> list[int]:
    """For each cell, the shard of the first virtual node at or after it, clockwise."""
    nodes = sorted((xxhash.xxh64_intdigest(f"shard {s} node {v}") % n_cells, s)
                   for s in range(n_shards) for v in range(virtual_nodes))
    places = [place for place, _ in nodes]
    return [nodes[bisect.bisect_left(places, cell) % len(nodes)][1] for cell in range(n_cells)]


def place_cells(cell_bytes: dict[int, int], n_shards: int, virtual_nodes: int, n_cells: int,
                slack: float) -> list[Segment]:
    """Fill the shards from the ring, none beyond ``1 + slack`` times the mean load.

    Cells are placed in an order drawn from their hash, so that no stretch of
    the ring is favoured. A cell is divided only where a shard becomes full.
    """
    ring = shard_ring(n_shards, virtual_nodes, n_cells)
    total = sum(cell_bytes.values())
    room = dict.fromkeys(range(n_shards), -int(-total * (1 + slack) // n_shards))
    segments = []
    for cell in sorted(cell_bytes, key=lambda c: (xxhash.xxh64_intdigest(f"cell {c}"), c)):
        done, size, at = 0, cell_bytes[cell], cell
        while done < size:
            while not room[ring[at % n_cells]]:
                at += 1
            shard = ring[at % n_cells]
            taken = min(size - done, room[shard])
            segments.append(Segment(cell, done, done + taken, shard))
            room[shard] -= taken
            done += taken
    return segments


def assign_shards(rows: DataFrame, key: str, size: str, n_shards: int, virtual_nodes: int = 128,
                  n_cells: int = 16384, slack: float = 0.001) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (gapless from 0 within the shard).

    ``size`` is a positive number of bytes; shard sizes stay within ``slack``
    of the mean, give or take one row. ``key`` should be close to unique:
    rows that share it share a cell. A null key is a key like any other, and
    equal rows get different slots. An empty table gives an empty result.
    Existing columns named ``shard`` or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    place = F.xxhash64(F.col(key))
    ties = [F.col(c) for c, kind in rows.dtypes if not kind.startswith(("map", "variant"))]
    in_cell = Window.partitionBy("_cell").orderBy("_place", *ties)
    placed = stored(
        rows.withColumns({"_place": place, "_cell": F.pmod(F.shiftrightunsigned(place, 11), F.lit(n_cells))})
        .withColumns({"_rank": F.row_number().over(in_cell),
                      "_end": F.sum(size).over(in_cell.rowsBetween(Window.unboundedPreceding, 0))})
        .withColumn("_begin", F.col("_end") - F.col(size)).drop("_place", "_end"), "ring_cells")

    cell_bytes = {r[0]: r[1] for r in placed.groupBy("_cell").agg(F.sum(size)).collect()}
    segments = place_cells(cell_bytes, n_shards, virtual_nodes, n_cells, slack) if cell_bytes else []
    plan = F.broadcast(spark.createDataFrame(
        [(s.cell, s.from_bytes, s.to_bytes, s.shard, i) for i, s in enumerate(segments)], PLAN_SCHEMA))
    taken = placed.join(plan, (F.col("_cell") == F.col("cell")) & (F.col("_begin") >= F.col("from_bytes"))
                        & (F.col("_begin") < F.col("to_bytes")))

    # One row for each segment: at most one for each cell and one more for each shard.
    counts = {r.segment: (r.first, r.n) for r in taken.groupBy("segment").agg(
        F.min("_rank").alias("first"), F.count("*").alias("n")).collect()}
    filled = dict.fromkeys(range(n_shards), 0)
    shifts = []
    for i, s in enumerate(segments):
        first, n = counts.get(i, (0, 0))
        shifts.append((i, filled[s.shard] - first))
        filled[s.shard] += n
    shift = F.broadcast(spark.createDataFrame(shifts, "segment int, shift long"))
    return (taken.join(shift, "segment").withColumn("slot", F.col("_rank") + F.col("shift"))
            .select(*rows.columns, "shard", "slot"))
