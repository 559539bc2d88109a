"""Near-duplicate documents by one-permutation minhash with optimal densification.

A document is its set of word shingles.  One hash of every shingle fills all
bins of a signature at once; empty bins borrow from bins drawn by a fixed hash
of their own number, which keeps the match probability equal to the similarity.
Documents that agree on a band of bins share a bucket.  First each member of a
bucket is compared with one hub, which joins most groups with few pairs.  Where a
bucket still holds several components, its members meet again at their rarest
common shingles, so no link inside a bucket is missed and few other pairs are
made.  Every comparison uses the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.key_filter import split_by_keys
from tidewater.llm.storage import stored
from tidewater.llm.word_tokens import text_slices
from tidewater.llm.worker_memory import releasing
from tidewater.session import ship_package

BINS, BANDS, BAND_BINS = 256, 36, 7
BIN_SHIFT = np.uint64(56)
SLICE_BYTES = 4 << 20
PROBES = 1024


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the runs of ``words`` words of each text.

    A-Z are lower-cased and ASCII white space separates words.  A text of fewer
    words is one shingle; a text without words, or null, has none.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    parts = split.flatten()
    real = pc.not_equal(parts, "")
    per_text = pc.list_value_length(split).to_numpy(zero_copy_only=False)
    text_of = np.repeat(np.arange(len(texts)), per_text)[real.to_numpy(zero_copy_only=False)]
    coded = parts.filter(real).dictionary_encode()
    known = pd.util.hash_array(np.array(coded.dictionary.to_pylist(), dtype=object), categorize=False)
    hashes = known[coded.indices.to_numpy(zero_copy_only=False)]
    ends = np.cumsum(np.bincount(text_of, minlength=len(texts)))
    runs, factor = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64), np.uint64(0x9E3779B97F4A7C15)
    for k in range(words):
        runs = mixed(runs * factor + hashes[k:k + len(runs)])
    out, start = [], 0
    for end in ends.tolist():
        if end - start >= words:
            out.append(np.unique(runs[start:end - words + 1]))
        else:
            short = np.uint64(end - start)
            for h in hashes[start:end]:
                short = mixed(np.array([short], dtype=np.uint64) * factor + h)[0]
            out.append(np.array([short] if end > start else [], dtype=np.uint64))
        start = end
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` minima for each non-empty set."""
    sizes = [len(s) for s in sets]
    values, rows = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    places = rows * BINS + (values >> BIN_SHIFT).astype(np.int64)
    first = np.flatnonzero(np.diff(places, prepend=-1))
    filled = np.zeros(len(sets) * BINS, dtype=bool)
    filled[places[first]] = True
    table = np.zeros(len(sets) * BINS, dtype=np.uint64)
    table[places[first]] = values[first]
    out, empty = table.copy(), np.flatnonzero(~filled)
    for attempt in range(PROBES):
        if not len(empty):
            break
        column = empty % BINS
        drawn = mixed((column * PROBES + attempt + 1).astype(np.uint64)) >> BIN_SHIFT
        source = empty - column + drawn.astype(np.int64)
        hit = filled[source]
        out[empty[hit]] = table[source[hit]]
        empty = empty[~hit]
    if len(empty):
        lone = np.minimum.reduceat(values, np.cumsum([0, *sizes[:-1]]))
        out[empty] = lone[empty // BINS]
    return out.reshape(len(sets), BINS)


def _sketch(words: int):
    weights = mixed(np.arange(1, BAND_BINS + 1, dtype=np.uint64))

    @releasing
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1), SLICE_BYTES):
                sets = shingle_sets(texts, words)
                full = [k for k, s in enumerate(sets) if len(s)]
                bands = np.zeros((len(sets), BANDS), dtype=np.int64)
                if full:
                    table = mixed(signatures([sets[k] for k in full]))
                    grouped = table[:, :BANDS * BAND_BINS].reshape(len(full), BANDS, BAND_BINS)
                    keys = (grouped * weights).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
                    bands[full] = mixed(keys).view(np.int64)
                keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, len(texts)), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(keys, pa.binary()), pa.array(list(bands), pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_key", "bands"])
                at += len(texts)

    return sketch


def _sets(words: int):
    @releasing
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1), SLICE_BYTES):
                own = pa.array([s.tobytes() for s in shingle_sets(texts, words)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), own], names=["id", "shingles"])
                at += len(texts)

    return sets


def _confirm(percent: int):
    @releasing
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, two in zip(batch.column(2), batch.column(3), strict=True):
                one, two = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (one, two))
                shared = len(np.intersect1d(one, two, assume_unique=True))
                linked.append(100 * shared >= percent * (len(one) + len(two) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(
                pa.array(linked, pa.bool_()))

    return confirm


def shared_buckets(classes: DataFrame) -> DataFrame:
    """(``bucket``, ``id``, ``n_members``) of every document in a bucket of two or more."""
    members = classes.select("id", F.explode("bands").alias("bucket"))
    return members.join(members.groupBy("bucket").agg(F.count("*").alias("n_members")).where("n_members > 1"), "bucket")


def hub_pairs(members: DataFrame) -> DataFrame:
    """Distinct (a, b) pairs: every member of a bucket with the one that meets most documents in all its buckets.

    The text that others were copied from shares more buckets than its copies do.
    """
    met = members.groupBy("id").agg(F.sum("n_members").alias("met"))
    hubs = members.join(met, "id").groupBy("bucket").agg(F.max_by("id", F.struct("met", "id")).alias("hub"))
    return (members.join(hubs, "bucket").where("id != hub")
            .select(F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b")).distinct())


@releasing
def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shingle of each set: (id, size of the set, shingle)."""
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            ids, sets = whole.slice(at, 500).columns
            own = [np.frombuffer(s.as_buffer(), dtype=np.int64) for s in sets]
            sizes = [len(s) for s in own]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(c, sizes)) for c in (ids.to_numpy(), sizes)] +
                                             [pa.array(np.concatenate(own))], names=["id", "n", "shingle"])


def open_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """(id, component) of the documents of every bucket that still holds several components."""
    placed = (members.join(components, members.id == components.node, "left")
              .select("bucket", "id", F.coalesce("component", "id").alias("component")))
    several = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return placed.join(several, "bucket", "left_semi").select("id", "component").distinct()


def open_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Distinct (a, b) pairs of different components among (id, component) rows, without those that can't be linked.

    Linked sets share at least ``percent`` hundredths of each.  So if the shingles
    that a set shares with any other are ordered from the rarest on, two linked
    sets have their first common shingle among the first few of each, and enough
    shingles left after it.  Only pairs that meet there are made.
    """
    spread = stored(sets.join(members.select("id"), "id", "left_semi").select("id", "shingles").mapInArrow(
        _spread, "id long, n long, shingle long"), "open-shingles")
    shared = spread.join(spread.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1"), "shingle")
    own = Window.partitionBy("id")
    left_over = F.count("*").over(own) - F.row_number().over(own.orderBy("holders", "shingle")) + 1
    first = (shared.withColumn("left", left_over).where(100 * F.col("left") >= percent * F.col("n"))
             .join(members, "id").select("shingle", "id", "n", "left", "component"))
    first = stored(first, "rare-shingles")
    held = first.groupBy("shingle", "component").agg(F.count("*").alias("holders"))
    mains = held.groupBy("shingle").agg(F.max_by("component", F.struct("holders", "component")).alias("main"),
                                        F.count("*").alias("components")).where("components > 1").drop("components")
    met = first.join(mains, "shingle")
    outer = met.where("component != main").select(*[F.col(c).alias(f"x_{c}") for c in ("shingle", "id", "n", "left", "component")])
    enough = (100 + percent) * F.least("left", "x_left") >= percent * (F.col("n") + F.col("x_n"))
    once = (F.col("component") == F.col("main")) | (F.col("x_id") > F.col("id"))
    return (outer.join(met, (F.col("x_shingle") == F.col("shingle")) & (F.col("x_component") != F.col("component")) & once & enough)
            .select(F.greatest("id", "x_id").alias("a"), F.least("id", "x_id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: its component of near-duplicate documents.

    Columns: ``doc_id``, ``n_shingles`` (distinct runs of ``words`` words),
    ``component_id`` (smallest id reachable over links) and ``kept`` (whether
    that is its own id).  Two documents are linked when the intersection of
    their sets is at least ``percent`` hundredths of the union.

    Null, empty and blank texts have no shingles and no links.  Rows sharing an
    id are one document.  A null id is linked with nothing and kept.
    """
    ship_package(docs.sparkSession)
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = stored(plain.mapInArrow(
        _sketch(words), "doc_id long, n_shingles long, set_key binary, bands array<long>"), "sketches")
    linkable = sketches.where("doc_id is not null and set_key is not null")
    same = stored(linkable.groupBy("set_key").agg(F.min("doc_id").alias("id")), "equal-sets")
    classes = stored(linkable.join(same, (linkable.set_key == same.set_key) & (linkable.doc_id == same.id))
                     .select("id", "bands").dropDuplicates(["id"]), "set-classes")
    members = stored(shared_buckets(classes), "shared-buckets")
    compared, _ = split_by_keys(plain, "doc_id", members.select("id"))
    sets = stored(compared.mapInArrow(_sets(words), "id long, shingles binary").distinct(), "shingle-sets")

    def links(pairs: DataFrame) -> DataFrame:
        both = pairs.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
        sizes = [F.octet_length(s).cast("long") for s in ("a_set", "b_set")]
        able = both.where(100 * F.least(*sizes) >= percent * F.greatest(*sizes))
        return able.select("a", "b", "a_set", "b_set").mapInArrow(_confirm(percent), "a long, b long")

    grown = connected_components(links(hub_pairs(members)))
    still_open = stored(open_members(members, grown), "open-members")
    rest = links(open_pairs(still_open, sets, percent))
    repeated = linkable.join(same, "set_key").where("doc_id != id").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    components = connected_components(rest.union(repeated).union(grown))
    return (sketches.join(components, sketches.doc_id == components.node, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
                    F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.lit(True)).alias("kept")))
