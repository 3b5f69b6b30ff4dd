"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points on a ring. A key belongs to the first point clockwise
of its hash, unless that shard is full; then it goes on clockwise to the first shard
with room. No shard can exceed its capacity, and a new shard moves few keys.

The ring is cut into fixed slices, and keys arrive in hashed waves. One count per
(wave, slice) is all the placement needs, so the driver holds a table whose size
depends on these two settings alone, however many rows there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promolake.llm.tables import documents, saved, utf8_bytes

SLICE_BITS = 12
WAVE_BITS = 4


def ring_order(shards: int, virtual_nodes: int = 64) -> list[list[int]]:
    """For every slice of the ring, all shards in the order a key meets them clockwise."""
    slices = 1 << SLICE_BITS
    points = []
    for shard in range(shards):
        for node in range(virtual_nodes):
            digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
            points.append((int.from_bytes(digest, "big"), shard))
    points.sort()
    owners = [[] for _ in range(slices)]
    for position, shard in points:
        owners[position >> (64 - SLICE_BITS)].append(shard)
    order: list[list[int]] = [[]] * slices
    ahead: list[int] = []
    for at in range(2 * slices - 1, -1, -1):
        here = list(dict.fromkeys(owners[at % slices]))
        ahead = here + [shard for shard in ahead if shard not in here]
        order[at % slices] = ahead
    return order


def capacities(rows: int, shards: int, slack: float) -> list[int]:
    """Most rows each shard may hold. Without slack the counts differ by one at most."""
    if slack > 0:
        return [int((1 + slack) * rows / shards) + 1] * shards
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def fill(counts: dict[tuple[int, int], int], order: Sequence[Sequence[int]], room: list[int]) -> list[tuple]:
    """Place counted keys in order of arrival.

    Returns (wave, slice, first, end, shard, slot): the keys ranked first to end - 1
    of that wave and slice go to the shard, the first of them into that slot.
    """
    used = [0] * len(room)
    runs = []
    for (wave, piece), count in sorted(counts.items()):
        rank = 0
        for shard in order[piece]:
            take = min(count - rank, room[shard] - used[shard])
            if take > 0:
                runs.append((wave, piece, rank, rank + take, shard, used[shard]))
                used[shard] += take
                rank += take
            if rank == count:
                break
    return runs


def assign_shards(
    rows: DataFrame, key: str, shards: int, virtual_nodes: int = 64, slack: float = 0.0, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard) to narrow rows.

    ``slack`` is the share by which a shard may exceed the mean; 0 gives equal counts,
    and more slack moves fewer keys when a shard is added. ``spread_by`` names columns
    that tell rows of one key apart, so that a very frequent key is dealt over all
    waves. Null keys share one place on the ring; rows equal in the key and in
    ``spread_by`` are interchangeable. An empty table gives an empty table. Columns
    named like the new ones are replaced. The rows are saved first, because they are
    read twice: pass ids and sizes, not whole texts.
    """
    rows = rows.drop("shard", "slot")
    position = F.xxhash64(F.lit("ring"), F.col(key))
    arrival = F.xxhash64(F.lit("wave"), F.col(key), *spread_by)
    placed = saved(
        rows.withColumns(
            {
                "_wave": F.shiftrightunsigned(arrival, 64 - WAVE_BITS).cast("int"),
                "_slice": F.shiftrightunsigned(position, 64 - SLICE_BITS).cast("int"),
                "_turn": arrival,
            }
        ),
        "shards",
    )
    counts = {(r[0], r[1]): r[2] for r in placed.groupBy("_wave", "_slice").count().collect()}
    room = capacities(sum(counts.values()), shards, slack)
    runs = rows.sparkSession.createDataFrame(
        fill(counts, ring_order(shards, virtual_nodes), room),
        "_wave int, _slice int, _first long, _end long, shard int, _slot long",
    )
    turn = Window.partitionBy("_wave", "_slice").orderBy("_turn", key, *spread_by)
    ranked = placed.withColumn("_rank", F.row_number().over(turn).cast("long") - 1)
    # At most one run per wave and slice and one more per shard: some 65,000 short rows.
    return (
        ranked.join(F.broadcast(runs), ["_wave", "_slice"])
        .where("_rank >= _first and _rank < _end")
        .withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_first"))
        .drop("_wave", "_slice", "_turn", "_rank", "_first", "_end", "_slot")
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents over 16 shards whose row counts differ by one at most."""
    rows = documents(spark, folder).select(
        "doc_id",
        (utf8_bytes(F.col("text")) + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return assign_shards(rows, "doc_id", 16, spread_by=["text_crc32"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
