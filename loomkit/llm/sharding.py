"""Shards of near-equal bytes through fixed virtual slots and a versioned slot map.

Every record hashes to one of a few thousand virtual slots and never changes
its slot.  Only the map from slots to shards changes: the first version packs
the slots by size, later versions move as few slots as balance needs.  Maps
have one row per slot, so planning them on the driver is bounded by the slot
count and not by the data.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from loomkit.session import new_work_dir

SLOTS = 4096


def with_slot(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus 1) and ``virtual_slot`` by a hash of id and text.

    Null texts have size 1; null ids hash like any value.  Rows equal in id and text share a slot.
    """
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint")
    return docs.withColumns({"size": size, "virtual_slot": F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).cast("int")})


def slot_totals(slotted: DataFrame) -> dict[int, tuple[int, int]]:
    """Rows and bytes of each occupied slot: at most one entry per slot."""
    found = slotted.groupBy("virtual_slot").agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).collect()
    return {r["virtual_slot"]: (r["n"], r["bytes"]) for r in found}


def pack_slots(sizes: Mapping[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """First slot map: largest slots first, each to the shard with the fewest bytes so far."""
    heap = [(0, s) for s in range(shards)]
    placed = {}
    for slot in sorted(range(slots), key=lambda k: (-sizes.get(k, 0), k)):
        load, shard = heapq.heappop(heap)
        placed[slot] = shard
        heapq.heappush(heap, (load + sizes.get(slot, 0), shard))
    return placed


def rebalance(placed: Mapping[int, int], sizes: Mapping[int, int], shards: int, tolerance: float = 0.01) -> dict[int, int]:
    """Next slot map: move slots from the fullest shard to the emptiest until sizes differ by ``tolerance`` of the mean.

    Slots of shards that no longer exist move first; all others stay where
    they are unless balance needs them.
    """
    out = {slot: shard for slot, shard in placed.items() if shard < shards}
    held: list[set[int]] = [set() for _ in range(shards)]
    load = [0] * shards
    for slot, shard in out.items():
        held[shard].add(slot)
        load[shard] += sizes.get(slot, 0)

    def put(slot: int, shard: int) -> None:
        out[slot] = shard
        held[shard].add(slot)
        load[shard] += sizes.get(slot, 0)

    for slot in sorted(set(placed) - set(out), key=lambda k: (-sizes.get(k, 0), k)):
        put(slot, min(range(shards), key=lambda s: (load[s], s)))
    mean = sum(load) / max(shards, 1)
    while True:
        full, free = max(range(shards), key=lambda s: load[s]), min(range(shards), key=lambda s: load[s])
        gap = load[full] - load[free]
        fitting = [k for k in held[full] if 0 < sizes.get(k, 0) < gap]
        if gap <= tolerance * mean or not fitting:
            return out
        slot = min(fitting, key=lambda k: (abs(sizes[k] - gap / 2), k))
        held[full].remove(slot)
        load[full] -= sizes[slot]
        put(slot, free)


def write_slot_map(spark: SparkSession, folder: str, version: int, placed: Mapping[int, int], rows: Mapping[int, int]) -> None:
    """Store one version of the map: slot, shard and the slot's first position within its shard."""
    next_place: dict[int, int] = {}
    entries = []
    for slot in sorted(placed):
        shard = placed[slot]
        entries.append({"virtual_slot": slot, "shard": shard, "first_place": next_place.get(shard, 0)})
        next_place[shard] = next_place.get(shard, 0) + rows.get(slot, 0)
    kind = "array<struct<virtual_slot:int,shard:int,first_place:bigint>>"
    table = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(entries)), kind)))
    table.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/version={version}")


def read_slot_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """Read one version of a stored slot map."""
    return spark.read.parquet(f"{folder}/version={version}")


def _sized(docs: DataFrame, slots: int) -> DataFrame:
    """``size``, ``virtual_slot`` and the whole row as ``doc``, so that no column of the caller's clashes."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "doc_id", "text")
    return with_slot(rows, slots).drop("doc_id", "text")


def _placed(sized: DataFrame, slot_map: DataFrame) -> DataFrame:
    """The documents with their shard; the map has one row per slot, so it is small whatever the data's size."""
    kept = [c for c in sized.schema["doc"].dataType.names if c not in ("size", "virtual_slot", "shard")]
    rows = sized.join(F.broadcast(slot_map.select("virtual_slot", "shard")), "virtual_slot")
    return rows.select(*[F.col(f"doc.`{c}`") for c in kept], "size", "virtual_slot", "shard")


def assign_shards(docs: DataFrame, shards: int, slots: int = SLOTS, map_folder: str | None = None) -> DataFrame:
    """All columns of ``docs`` plus ``size``, ``virtual_slot`` and ``shard``; shards hold near-equal bytes.

    Columns of these names in ``docs`` are replaced.  The map's first version is written to ``map_folder``, which
    must not hold a map yet (by default a new folder in the shared work area); ``reassign_shards`` goes on from
    there.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = map_folder or new_work_dir(spark, "slot-map")
    sized = _sized(docs, slots)
    totals = slot_totals(sized)
    placed = pack_slots({k: b for k, (_, b) in totals.items()}, shards, slots)
    write_slot_map(spark, folder, 1, placed, {k: n for k, (n, _) in totals.items()})
    return _placed(sized, read_slot_map(spark, folder, 1))


def reassign_shards(docs: DataFrame, shards: int, map_folder: str, tolerance: float = 0.01) -> DataFrame:
    """Like ``assign_shards``, from the newest map in ``map_folder``: only slots that balance needs change shards.

    For a corpus that has grown or a new number of shards.  Writes the next version of the map and leaves the
    older ones, so that earlier placements can still be read.
    """
    spark = docs.sparkSession
    version = spark.read.parquet(map_folder).agg(F.max("version")).first()[0]
    # One row per slot.
    placed = {r.virtual_slot: r.shard for r in read_slot_map(spark, map_folder, version).collect()}
    sized = _sized(docs, len(placed))
    totals = slot_totals(sized)
    moved = rebalance(placed, {k: b for k, (_, b) in totals.items()}, shards, tolerance)
    write_slot_map(spark, map_folder, version + 1, moved, {k: n for k, (n, _) in totals.items()})
    return _placed(sized, read_slot_map(spark, map_folder, version + 1))


def shard_places(docs: DataFrame, shards: int, slots: int = SLOTS) -> DataFrame:
    """One row per document: its shard and its place there, gapless from 0, with size and text checksum."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "slot-map")
    sharded = assign_shards(docs.select("doc_id", "text"), shards, slots, folder)
    first = F.broadcast(read_slot_map(spark, folder, 1).select("virtual_slot", "first_place"))
    rows = sharded.join(first, "virtual_slot").withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")))).drop("text")
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    return rows.withColumn("place", F.col("first_place") + F.row_number().over(within) - 1).drop("first_place")
