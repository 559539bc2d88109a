"""Phrases whose words stand together more often than chance, counted by sorting suffix pointers.

Every word starts a suffix of its text.  Suffixes are dealt to tasks by their
leading words, so that a task sees all suffixes that begin alike.  There a
multikey quicksort splits the pointers into less, equal and greater at one word
after another: the size of an equal part is the count of its phrase, and a part
too small to hold a frequent phrase is left unsorted.

Before that, bitmaps of a fixed size tell which words, pairs and triples of
words can be frequent at all; a suffix ends where the next triple can't be, so
that most suffixes are short and many are equal.  A bitmap may let a rare phrase
pass but never stops a frequent one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.near_dedup import mixed
from tidewater.llm.storage import stored
from tidewater.llm.word_tokens import text_slices
from tidewater.session import ship_package

SLICE_BYTES = 8 << 20
#: Bits of each bitmap; a larger one lets fewer rare phrases pass.
FILTER_BITS = 1 << 26
#: Places of a bitmap that are counted together; a place within a block fits 16 bits.
BLOCK = 1 << 16
BLOCK_TASKS = 64
#: Words of the longest phrases that have a bitmap.
FILTERED_WORDS = 3
SUFFIX_ROWS = 400_000

#: What a byte is: 0 part of a word, 1 a gap between words, 2 the end of a piece.
KIND = np.zeros(256, dtype=np.uint8)
KIND[list(b" \t")] = 1
KIND[list(b".,;:!?\n\v\f\r")] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


class Words:
    """The words of a slice of texts: codes into a dictionary, with the piece and text each stands in."""

    def __init__(self, texts: pa.Array, langs: pa.Array) -> None:
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts), "\n")[0]
        data = np.frombuffer(joined.as_buffer(), dtype=np.uint8)
        kind = KIND[data]
        inside = np.concatenate(([False], kind == 0, [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
        body = LOWER[data[inside[1:-1]]]
        coded = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(body)).dictionary_encode()
        self.dictionary, self.codes = coded.dictionary, coded.indices.to_numpy()
        self.piece = np.cumsum(kind == 2, dtype=np.int32)[starts]
        text_of = np.searchsorted(np.cumsum(sizes + 1), starts, side="right")
        own = langs.dictionary_encode()
        self.langs, self.lang = own.dictionary, own.indices.to_numpy()[text_of]

    def counts(self) -> pa.Table:
        return pa.table([pa.array(self.lang), pa.array(self.codes)], names=["lang", "word"]).group_by(
            ["lang", "word"]).aggregate([([], "count_all")]).combine_chunks()

    def keys(self) -> np.ndarray:
        """A hash of each word and its language."""
        words, langs = (pd.util.hash_array(np.array(d.to_pylist(), dtype=object), categorize=False)
                        for d in (self.dictionary, self.langs))
        return mixed(words[self.codes] ^ mixed(langs)[self.lang])


def _per_slice(work: Callable[[Words], Iterator[pa.RecordBatch]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1), SLICE_BYTES):
                words = Words(texts, batch.column(0).slice(at, len(texts)))
                at += len(texts)
                if len(words.codes):
                    yield from work(words)

    return run


def count_words(words: Words) -> Iterator[pa.RecordBatch]:
    """(lang, phrase, n) of every word of a slice."""
    counts = words.counts()
    yield pa.RecordBatch.from_arrays(
        [pc.take(words.langs, counts["lang"].combine_chunks()), pc.take(words.dictionary, counts["word"].combine_chunks()),
         counts["count_all"].combine_chunks()], names=["lang", "phrase", "n"])


def _bitmap(places: DataFrame) -> Broadcast:
    """The distinct numbers in column ``place``, all below ``FILTER_BITS``, as one packed bitmap."""
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    blocks = places.groupBy(F.expr("place div 64").alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    packed = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    packed[blocks["at"].to_numpy()] = blocks["bits"].to_numpy()
    return places.sparkSession.sparkContext.broadcast(packed.view(np.uint8))


def _holds(bitmap: Broadcast, keys: np.ndarray) -> np.ndarray:
    place = (keys % np.uint64(FILTER_BITS)).astype(np.int64)
    return (bitmap.value[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def _possible(words: Words, filters: list[Broadcast]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For phrases of one word, of two and so on: whether the one at each word can be frequent, and its hash.

    The last phrases are a word longer than the last filter's; only their parts are looked up.
    """
    own = keys = words.keys()
    able = _holds(filters[0], keys)
    yield able, keys
    for length, known in enumerate([*filters[1:], None], start=1):
        keys = mixed(keys[:-1] * np.uint64(3) + own[length:])
        able = able[:-1] & able[1:] & (words.piece[length:] == words.piece[:-length])
        if known is not None:
            able[able] = _holds(known, keys[able])
        yield able, keys


def _places(filters: list[Broadcast], least: int):
    """(block, places): where the phrases after the last filter's stand in their bitmap, once for each occurrence.

    More than ``least`` occurrences in a slice tell no more than ``least`` do.
    """

    def places(words: Words) -> Iterator[pa.RecordBatch]:
        *_, (able, keys) = _possible(words, filters)
        place, n = np.unique((keys[able] % np.uint64(FILTER_BITS)).astype(np.int32), return_counts=True)
        place = np.repeat(place, np.minimum(n, max(least, 1)))
        cuts = np.searchsorted(place, np.arange(0, FILTER_BITS + 1, BLOCK))
        low = pa.py_buffer((place % BLOCK).astype("<u2"))
        blocks = pa.BinaryArray.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((2 * cuts).astype(np.int32)), low])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(blocks), dtype=np.int32)), blocks], names=["block", "places"])

    return places


def _frequent_places(least: int):
    """(block, bits): the places of each block that occur at least ``least`` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, places in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if block not in counts:
                    counts[block] = np.zeros(BLOCK, dtype=np.int32)
                np.add.at(counts[block], np.frombuffer(places.as_buffer(), dtype="<u2"), 1)
        bits = [np.packbits(c >= least, bitorder="little").tobytes() for c in counts.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int32()), pa.array(bits, pa.binary())], names=["block", "bits"])

    return count


def _next_filter(docs: DataFrame, filters: list[Broadcast], least: int) -> Broadcast:
    """The bitmap of the phrases that are a word longer than the last filter's."""
    places = docs.mapInArrow(_per_slice(_places(filters, least)), "block int, places binary")
    blocks = places.where(F.length("places") > 0).repartition(BLOCK_TASKS, "block").mapInArrow(
        _frequent_places(least), "block int, bits binary").toArrow()
    packed = np.zeros((FILTER_BITS // BLOCK, BLOCK // 8), dtype=np.uint8)
    for block, bits in zip(blocks["block"].to_pylist(), blocks["bits"].to_pylist(), strict=True):
        packed[block] = np.frombuffer(bits, dtype=np.uint8)
    return docs.sparkSession.sparkContext.broadcast(packed.reshape(-1))


def _suffixes(filters: list[Broadcast], most_words: int):
    """(lang, phrase, n): the start of every suffix, as far as it can be frequent, equal ones counted."""

    def suffixes(words: Words) -> Iterator[pa.RecordBatch]:
        able = [np.concatenate((a, np.zeros(most_words, dtype=bool))) for a, _ in islice(_possible(words, filters), len(filters))]
        starts = np.flatnonzero(able[1])
        columns, alive = [words.lang[starts], words.codes[starts]], np.ones(len(starts), dtype=bool)
        for k in range(1, most_words):
            known = min(k, len(able) - 1)
            alive = alive & able[known][starts + k - known]
            columns.append(np.where(alive, words.codes[np.minimum(starts + k, len(words.codes) - 1)], -1))
        names = ["lang", *[f"w{k}" for k in range(most_words)]]
        same = pa.table([pa.array(c) for c in columns], names=names).group_by(names).aggregate([([], "count_all")])
        for part in same.to_batches(max_chunksize=100_000):
            texts = []
            for k in range(most_words):
                code = part.column(f"w{k}")
                texts.append(pc.take(words.dictionary, pc.if_else(pc.less(code, 0), None, code)))
            yield pa.RecordBatch.from_arrays(
                [pc.take(words.langs, part.column("lang")),
                 pc.binary_join_element_wise(*texts, " ", null_handling="skip"), part.column("count_all")],
                names=["lang", "phrase", "n"])

    return suffixes


def equal_parts(keys: np.ndarray, weights: np.ndarray, routed: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Multikey quicksort: (a row, length, count) of every phrase that can be frequent.

    ``keys`` has one row of word codes per pointer, the language first, padded
    with -1.  ``routed`` tells by how many leading words a row was dealt: shorter
    phrases are also counted by other tasks, so they are reported however small.
    """
    todo = [(np.arange(len(keys)), 0)]
    while todo:
        rows, depth = todo.pop()
        if not len(rows) or (weights[rows].sum() < least and routed[rows].max() <= max(depth, 2)):
            continue
        column = keys[rows, depth]
        pivot = column[len(column) // 2]
        todo += [(rows[column < pivot], depth), (rows[column > pivot], depth)]
        if pivot < 0:
            continue
        rows = rows[column == pivot]
        count = int(weights[rows].sum())
        if depth > 1 and (count >= least or routed[rows[0]] > depth):
            yield int(rows[0]), depth, count
        if depth + 1 < keys.shape[1]:
            todo.append((rows, depth + 1))


def _count_phrases(least: int, most_words: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        rows = pa.Table.from_batches(parts).combine_chunks()
        split = pc.split_pattern(rows["phrase"].combine_chunks(), " ")
        lengths = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        words = split.flatten().dictionary_encode()
        keys = np.full((rows.num_rows, most_words + 1), -1, dtype=np.int64)
        keys[:, 0] = rows["lang"].combine_chunks().dictionary_encode().indices.to_numpy()
        row = np.repeat(np.arange(rows.num_rows), lengths)
        place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        keys[row, place + 1] = words.indices.to_numpy()
        found = list(equal_parts(keys, rows["n"].to_numpy(), rows["routed"].to_numpy(), least))
        if found:
            at, length, counts = (np.array(c) for c in zip(*found, strict=True))
            texts = [pc.take(words.dictionary, pa.array(keys[at, k + 1], mask=k >= length)) for k in range(most_words)]
            yield pa.RecordBatch.from_arrays(
                [pc.take(rows["lang"], pa.array(at)).combine_chunks(),
                 pc.binary_join_element_wise(*texts, " ", null_handling="skip"), pa.array(counts)],
                names=["lang", "phrase", "n"])

    return count


def route(suffixes: DataFrame, most_words: int) -> DataFrame:
    """Add ``head``, the leading words by which a suffix is dealt, and ``routed``, their number.

    Two words lead, or as many more as it takes until no head has over a thousandth of the rows.
    """
    crowd = max(1000, min(suffixes.count() // 1000, SUFFIX_ROWS))
    out = suffixes.withColumn("head", F.substring_index("phrase", " ", 2)).withColumn("routed", F.lit(2))
    for length in range(3, most_words + 1):
        crowded = stored(out.where(F.col("routed") == length - 1).groupBy("lang", "head").count()
                         .where(F.col("count") > crowd).select("lang", "head", F.lit(length).alias("longer")), "crowded-heads")
        if crowded.isEmpty():
            break
        out = out.join(crowded, ["lang", "head"], "left").select(
            "lang", "phrase", "n", F.when(F.col("longer").isNull(), F.col("head"))
            .otherwise(F.substring_index("phrase", " ", length)).alias("head"), F.coalesce("longer", "routed").alias("routed"))
    return out


def phrase_counts(docs: DataFrame, least: int, most_words: int) -> tuple[DataFrame, DataFrame]:
    """(all words, frequent phrases), both as (lang, phrase, n), of rows (lang, text)."""
    schema = "lang string, phrase string, n long"
    words = stored(docs.mapInArrow(_per_slice(count_words), schema).groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "words")

    def word_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = (pd.util.hash_array(c.to_numpy(zero_copy_only=False), categorize=True) for c in batch.columns)
            place = mixed(texts ^ mixed(langs)) % np.uint64(FILTER_BITS)
            yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int64))], names=["place"])

    filters = [_bitmap(words.where(F.col("n") >= least).select("lang", "phrase").mapInArrow(word_places, "place long"))]
    while len(filters) < min(FILTERED_WORDS, max(most_words, 2)):
        filters.append(_next_filter(docs, filters, least))
    suffixes = stored(docs.mapInArrow(_per_slice(_suffixes(filters, most_words)), schema)
                      .groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "suffixes")
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, suffixes.count() // SUFFIX_ROWS)
    counted = (route(suffixes, most_words).repartition(tasks, "lang", "head").select("lang", "phrase", "n", "routed")
               .mapInArrow(_count_phrases(least, most_words), schema))
    phrases = counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return words, stored(phrases, "phrases")


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text", least: int = 100, most_words: int = 5,
                 absorbed_percent: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line
    ends; a phrase is two to ``most_words`` words in a row within a piece that
    occur at least ``least`` times, overlaps included.  Columns: ``lang``,
    ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (the counts of its two
    parts at the cut that scores lowest), ``n`` (all words of the language) and
    ``score``, floor(1000 * a * n / (l * r)).  A phrase inside a longer one with
    at least ``absorbed_percent`` hundredths of its count is left out.

    A null text is empty; a null language is ``und``.  Repeated rows count each
    time.  Ties go to the greater count, then the lesser phrase.  A table without
    words gives no rows.
    """
    ship_package(docs.sparkSession)
    plain = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    words, phrases = phrase_counts(plain, least, most_words)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("words"))
    known = stored(words.where(F.col("n") >= least).unionByName(phrases), "known-phrases")

    parts = F.split("phrase", " ", -1)
    cut = phrases.withColumnRenamed("n", "a").withColumn("parts", parts).withColumn(
        "k", F.explode(F.sequence(F.lit(1), F.size("parts") - 1)))
    cut = cut.select("lang", "phrase", "a", "k", F.concat_ws(" ", F.slice("parts", F.lit(1), F.col("k"))).alias("first"),
                     F.concat_ws(" ", F.slice("parts", F.col("k") + 1, F.size("parts"))).alias("rest"))
    both = (cut.join(known.toDF("lang", "first", "l"), ["lang", "first"]).join(known.toDF("lang", "rest", "r"), ["lang", "rest"])
            .join(sizes, "lang"))
    a, n, left, right = (F.col(c).cast("decimal(19,0)") for c in ("a", "words", "l", "r"))
    scored = both.select("lang", "phrase", "a", "k", "l", "r", F.col("words").alias("n"), a.alias("da"), n.alias("dn"),
                         left.alias("dl"), right.alias("dr")).withColumn(
        "score", F.expr("cast(da * dn as decimal(35,0)) * 1000bd div (dl * dr)"))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    longer = phrases.withColumn("parts", parts).where(F.size("parts") > 2).select(
        "lang", "n", F.explode(F.array(F.concat_ws(" ", F.slice("parts", F.lit(1), F.size("parts") - 1)),
                                       F.concat_ws(" ", F.slice("parts", F.lit(2), F.size("parts"))))).alias("phrase"))
    around = longer.groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    free = lowest.join(around, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("around") < absorbed_percent * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
