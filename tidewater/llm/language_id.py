"""Language identification with Bloom filters whose slots hold one bit per language.

Each letter trigram that is typical of some languages sets their bits in a few
hashed slots.  Looking a trigram up ANDs its slots and so returns all languages
that contain it at once.  A text's hits are counted per language, corrected for
the hits that a filter so full gives by chance, and the best share decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.word_tokens import text_slices
from tidewater.llm.worker_memory import releasing
from tidewater.session import ship_package

UNDETERMINED = "und"
SLICE_BYTES = 256 << 10
SPACE = 32
SLOTS_PER_GRAM = 16
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For every code point its lower-case form, or a space where it is no letter."""
    table = np.full(0x110000, SPACE, dtype=np.uint32)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            low = char.lower()
            table[point] = ord(low) if len(low) == 1 else point
    return table


def letter_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all trigrams with a letter in the middle, and the text each belongs to.

    White space and all other characters count as a gap, so a trigram may start
    or end at a word's edge.  A code is the three code points in 63 bits.
    """
    bodies = [f" {t} " if t else " " for t in texts.to_pylist()]
    points = np.frombuffer("".join(bodies).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    letters = letter_table()[points].astype(np.uint64)
    middle = np.flatnonzero(letters[1:-1] != SPACE) + 1
    codes = letters[middle - 1] << np.uint64(42) | letters[middle] << np.uint64(21) | letters[middle + 1]
    ends = np.cumsum([len(b) for b in bodies])
    return codes, np.searchsorted(ends, middle, side="right")


@dataclass(frozen=True)
class LanguageFilter:
    """``planes[p][slot]`` holds the bits of languages 64 p to 64 p + 63."""

    languages: list[str]
    planes: np.ndarray
    chance: np.ndarray

    def slots(self, codes: np.ndarray) -> list[np.ndarray]:
        shift = np.uint64(64 - int(self.planes.shape[1]).bit_length() + 1)
        return [(codes ^ codes >> np.uint64(29)) * m >> shift for m in MULTIPLIERS]

    def shares(self, codes: np.ndarray, text_of: np.ndarray, texts: int) -> np.ndarray:
        """For each text and language, the share of trigrams found beyond chance."""
        totals = np.maximum(np.bincount(text_of, minlength=texts), 1)
        places, out = self.slots(codes), np.zeros((texts, len(self.languages)))
        for p, plane in enumerate(self.planes):
            found = plane[places[0]]
            for place in places[1:]:
                found &= plane[place]
            for k in range(p * 64, min(len(self.languages), p * 64 + 64)):
                hit = (found >> np.uint64(k % 64) & np.uint64(1)).astype(bool)
                out[:, k] = np.bincount(text_of[hit], minlength=texts)
        return np.clip((out / totals[:, None] - self.chance) / (1 - self.chance), 0.0, 1.0)


def build_filter(languages: list[str], grams: np.ndarray, members: np.ndarray) -> LanguageFilter:
    """A filter of (trigram code, language number) pairs."""
    size = 1 << max(10, int(SLOTS_PER_GRAM * max(1, len(np.unique(grams)))).bit_length())
    planes = np.zeros((len(languages) // 64 + 1, size), dtype=np.uint64)
    empty = LanguageFilter(languages, planes, np.zeros(len(languages)))
    for place in empty.slots(grams):
        np.bitwise_or.at(planes, (members // 64, place), np.uint64(1) << (members % 64).astype(np.uint64))
    full = [(planes[k // 64] >> np.uint64(k % 64) & np.uint64(1)).mean() for k in range(len(languages))]
    return LanguageFilter(languages, planes, np.array(full) ** len(MULTIPLIERS))


def fit_languages(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                  texts_per_language: int = 2000, typical: float = 0.5) -> LanguageFilter:
    """Learn from texts with a known language; rows with a null text or language are left out.

    At most ``texts_per_language`` texts of each language are read, those with
    the smallest hash of their id.  A trigram belongs to a language if its rate
    there is at least ``typical`` of its highest rate in any language.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    known = labelled.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    known = known.where("lang is not null and text is not null")
    # One row per language; only hashes low enough to be among the smallest are ordered.
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    below = (F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5) * F.col("n")
    low = known.select("doc_id", "lang").join(F.broadcast(sizes), "lang").where(
        below <= texts_per_language + 10 * texts_per_language**0.5)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (low.withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= texts_per_language).select("doc_id", "lang").distinct())
    sample = known.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi").select("lang", "text")

    @releasing
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1), SLICE_BYTES):
                codes, text_of = letter_trigrams(texts)
                named = batch.column(0).slice(at, len(texts)).dictionary_encode()
                at += len(texts)
                number = named.indices.to_numpy(zero_copy_only=False)[text_of]
                for k, name in enumerate(named.dictionary.to_pylist()):
                    grams, n = np.unique(codes[number == k], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(grams), pa.string()), pa.array(grams.astype(np.int64)), pa.array(n)],
                        names=["lang", "gram", "n"])

    counts = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rate = F.col("n") / F.sum("n").over(Window.partitionBy("lang"))
    highest = F.max("rate").over(Window.partitionBy("gram"))
    rows = (counts.withColumn("rate", rate).withColumn("highest", highest)
            .where((F.col("rate") >= typical * F.col("highest")) & (F.col("n") > 1)).select("lang", "gram").toPandas())
    languages = sorted(rows["lang"].unique())
    members = rows["lang"].map({name: k for k, name in enumerate(languages)}).to_numpy(dtype=np.int64)
    return build_filter(languages, rows["gram"].to_numpy(dtype=np.int64).astype(np.uint64), members)


def identify_languages(docs: DataFrame, model: LanguageFilter, text: str = "text",
                       lang_pred: str = "lang_pred", score: str = "lang_score") -> DataFrame:
    """``docs`` with the language of each whole text and the share of its trigrams found in it.

    A null text, one without letters, and every text of an untrained model give
    ``und`` with score 0.  Equal shares go to the language first in the alphabet.
    Columns with the names of the two new ones are replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(f"{lang_pred} string, {score} double")
    @releasing
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filters = shared.value
        names = np.array([*filters.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            found, best = [np.array([], dtype=int)], [np.array([])]
            for texts in text_slices(batch, SLICE_BYTES):
                codes, text_of = letter_trigrams(texts)
                shares = np.hstack([filters.shares(codes, text_of, len(texts)), np.zeros((len(texts), 1))])
                top = np.where(np.bincount(text_of, minlength=len(texts)) > 0, shares.argmax(axis=1), len(names) - 1)
                found.append(top)
                best.append(shares[np.arange(len(texts)), top])
            yield pa.StructArray.from_arrays(
                [pa.array(names[np.concatenate(found)], pa.string()), pa.array(np.concatenate(best))], names=[lang_pred, score])

    own = [c for c in docs.columns if c not in (lang_pred, score)]
    return docs.select(*own, predict(F.col(text)).alias("language")).select(*own, "language.*")
