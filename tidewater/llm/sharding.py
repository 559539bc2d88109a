"""Placing rows in shards by a hierarchical weighted hash tree.

The tree has regions, racks and shards.  A row descends it: on each level every
child draws ``-ln(u) / weight`` from a hash of the row's key and the child's
name, and the smallest draw wins.  Raising the weight of one subtree lowers only
its own draws, so rows move only into it.  A shard added as a region of its own
therefore takes rows only into itself and moves no other row.  A shard added to
an existing rack also lets rows that enter its region settle on its neighbours.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import stored


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree: its number, where it stands, and its share of rows."""

    number: int
    region: int
    rack: int
    weight: float = 1.0


def regular_tree(shards: int, founded: int = 40, racks: int = 2, shards_per_rack: int = 4) -> list[Shard]:
    """``shards`` equal shards: the first ``founded`` fill rack after rack and region after region.

    Each later shard is a region of its own, so that it takes rows only into itself.
    """
    in_region = racks * shards_per_rack
    first = min(founded, shards)
    regions = -(-first // in_region)
    return [Shard(n, n // in_region, n % in_region // shards_per_rack) if n < first else Shard(n, regions + n - first, 0)
            for n in range(shards)]


def _draw(key: Column, name: Column, weight: Column) -> Column:
    """An exponential draw with rate ``weight``, fixed by the key and the child's name."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, name), 11).cast("double") + 0.5) / float(1 << 53)
    return -F.log(uniform) / weight


def _lightest(key: Column, children: Column) -> Column:
    return F.array_min(F.transform(children, lambda c: F.struct(
        _draw(key, c["name"], c["weight"]).alias("draw"), c["id"].alias("id"))))["id"]


def _level(nodes: dict[int, dict[int, tuple[str, float]]]) -> Column:
    """parent -> array of (id, name, weight), as one literal map."""
    pairs = []
    for parent, children in sorted(nodes.items()):
        pairs += [F.lit(parent), F.array(*[
            F.struct(F.lit(i).alias("id"), F.lit(name).alias("name"), F.lit(float(w)).alias("weight"))
            for i, (name, w) in sorted(children.items())])]
    return F.create_map(*pairs)


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard number of ``key`` after descending ``tree``; a null key has a fixed shard too."""
    regions: dict = defaultdict(lambda: defaultdict(lambda: ("", 0.0)))
    racks: dict = defaultdict(lambda: defaultdict(lambda: ("", 0.0)))
    leaves: dict = defaultdict(dict)
    rack_ids: dict[tuple[int, int], int] = {}
    for s in tree:
        if s.weight <= 0:
            continue
        rack = rack_ids.setdefault((s.region, s.rack), len(rack_ids))
        regions[0][s.region] = (f"region {s.region}", regions[0][s.region][1] + s.weight)
        racks[s.region][rack] = (f"rack {s.region}/{s.rack}", racks[s.region][rack][1] + s.weight)
        leaves[rack][s.number] = (f"shard {s.number}", s.weight)
    region = _lightest(key, _level(regions)[F.lit(0)])
    rack = _lightest(key, F.element_at(_level(racks), region))
    return _lightest(key, F.element_at(_level(leaves), rack))


def place_rows(docs: DataFrame, shards: int = 40, doc_id: str = "doc_id", text: str = "text",
               overhead: int = 16, founded: int = 40) -> DataFrame:
    """Shard, and dense slot within the shard, of every row of ``docs``.

    Columns: ``doc_id``, ``size`` (UTF-8 bytes of the text plus ``overhead``),
    ``text_crc32``, ``law`` (``key``: only the id and the number of shards
    decide), ``shard``, ``slot`` (0, 1, ... without gaps in each shard) and
    ``grown_shard`` (the shard after one more is added as a region of its own).

    ``founded`` is the number of shards that the tree began with; it stays the
    same as shards are added.  From there on, ``shard`` with one more shard is the
    ``grown_shard`` of today.  Fewer shards than that form a tree of their own.

    A null text has no bytes and crc32 0.  Repeated ids share a shard and get
    slots of their own.  Slots are numbered inside hash buckets and shifted by
    the rows of the buckets before, so no shard passes through a single task.
    """
    tree = regular_tree(shards, founded)
    grown = regular_tree(shards + 1, min(founded, shards))
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(body) + overhead).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"))
    placed = stored(rows.withColumns({
        "shard": shard_of(F.col("doc_id"), tree).cast("int"),
        "grown_shard": shard_of(F.col("doc_id"), grown).cast("int"),
        "bucket": F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(_buckets(docs)))}), "placed-rows")

    counts = placed.groupBy("shard", "bucket").count()
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_slot"))
    inside = Window.partitionBy("shard", "bucket").orderBy("doc_id", "size", "text_crc32")
    return (placed.withColumn("place", F.row_number().over(inside))
            .join(offsets, ["shard", "bucket"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                    (F.col("first_slot") + F.col("place") - 1).cast("long").alias("slot"), "grown_shard"))


def _buckets(docs: DataFrame) -> int:
    """Hash buckets a shard is numbered in: as many as the session's shuffles have partitions."""
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
