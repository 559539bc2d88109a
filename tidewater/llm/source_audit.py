"""How far the sources of each language differ in the terms they use.

Arrow counts terms inside each task; Spark adds the counts up by term.  Every
term is then one row with its count in each source, and batches of such rows
are matrices of terms by sources, from which the divergences are summed.  All
arithmetic is on integers, so the results don't depend on the order of rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.llm.word_tokens import text_slices
from tidewater.session import ship_package

#: A term is a run of ASCII letters and characters outside ASCII; this is what separates terms.
NO_TERM = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
SLICE_BYTES = 8 << 20
ONE = 1_000_000_000
PART_SCHEMA = "lang string, source string, part string, item string, value long"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, occurrences, texts that hold it) of every slice of (lang, source, text) rows."""
    for batch in batches:
        at = 0
        for texts in text_slices(batch.column(2), SLICE_BYTES):
            split = pc.split_pattern_regex(pc.ascii_lower(texts), NO_TERM)
            per_text = pc.list_value_length(split).to_numpy(zero_copy_only=False)
            coded = split.flatten().dictionary_encode()
            group = [batch.column(c).slice(at, len(texts)).dictionary_encode() for c in (0, 1)]
            at += len(texts)
            text_of = np.repeat(np.arange(len(texts)), per_text)
            pairs = pa.table([pa.array(text_of), coded.indices], names=["text", "term"]).group_by(["text", "term"])
            per = pairs.aggregate([([], "count_all")])
            owners = [pc.take(g.indices, per["text"]) for g in group]
            sums = pa.table([*owners, per["term"], per["count_all"]], names=["lang", "source", "term", "n"]).group_by(
                ["lang", "source", "term"]).aggregate([("n", "sum"), ("n", "count")]).combine_chunks()
            if sums.num_rows:
                out = pa.table([pc.take(group[0].dictionary, sums["lang"]), pc.take(group[1].dictionary, sums["source"]),
                                pc.take(coded.dictionary, sums["term"]), sums["n_sum"], sums["n_count"]],
                               names=["lang", "source", "term", "n", "texts"])
                yield from out.filter(pc.not_equal(out["term"], "")).combine_chunks().to_batches()


def shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """``1 + floor(ONE * (count + 1) / (total + terms))``, exact beyond 64 bits."""
    if (int(counts.max(initial=0)) + 1) * ONE < 2 ** 63:
        return 1 + ONE * (counts + 1) // (totals + terms)
    wide = ONE * (counts.astype(object) + 1) // (totals.astype(object) + terms)
    return 1 + wide.astype(np.int64)


def _compare(groups: dict[str, tuple[list[str], np.ndarray, int]], top: int):
    """Partial results of rows (lang, term, sources, counts): summed source pairs and leading terms."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                own = batch.filter(pc.equal(batch.column(0), lang))
                own = own.take(pc.sort_indices(own.column(1)))
                names, totals, terms = groups[lang]
                matrix = np.zeros((own.num_rows, len(names)), dtype=np.int64)
                rows = np.repeat(np.arange(own.num_rows), pc.list_value_length(own.column(2)).to_numpy())
                columns = pc.index_in(own.column(2).flatten(), pa.array(names, pa.string())).to_numpy()
                matrix[rows, columns] = own.column(3).flatten().to_numpy()
                p = shares(matrix, totals, terms)
                pairs = sums.setdefault(lang, np.zeros((len(names), len(names)), dtype=np.int64))
                for other in range(len(names)):
                    q = p[:, other:other + 1]
                    pairs[:, other] += ((p - q) * (p - q) // q).sum(axis=0)
                q = shares(matrix.sum(axis=1), totals.sum(), terms)
                for column, name in enumerate(names):
                    more = np.flatnonzero((matrix[:, column] > 0) & (p[:, column] > q))
                    value = (p[more, column] - q[more]) ** 2 // q[more]
                    first = np.argsort(-value, kind="stable")[:top]
                    yield _part(lang, [name] * len(first), "term", own.column(1).take(pa.array(more[first])), value[first])
        for lang, pairs in sums.items():
            names = groups[lang][0]
            for column, name in enumerate(names):
                yield _part(lang, [name] * len(names), "pair", pa.array(names, pa.string()), pairs[column])

    return compare


def _part(lang: str, sources: list[str], part: str, items: pa.Array, values: np.ndarray) -> pa.RecordBatch:
    size = len(values)
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * size, pa.string()), pa.array(sources, pa.string()), pa.array([part] * size, pa.string()),
         items, pa.array(values, pa.int64())], names=["lang", "source", "part", "item", "value"])


def audit_sources(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                  least_texts: int = 3, top: int = 200) -> DataFrame:
    """Divergence of each source from the others of its language, and the terms that set it apart.

    A language keeps the terms that at least ``least_texts`` of its rows hold.  A
    group's share of a term is p = 1 + floor(10**9 * (count + 1) / (N + V)), with N
    its occurrences of all V kept terms.  Two shares differ by floor((p - q)**2 / q).

    Columns: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.  Part
    ``pair`` has every other source of the language with the summed difference
    from it.  Part ``term`` has up to ``top`` terms that the source uses more than
    its language does.  Ranks follow the value downwards, ties the item upwards.

    Null texts, languages and sources count as empty ones.  Repeated rows count
    each time.  A source without terms is still compared; without kept terms all
    differences are 0.  An empty table gives no rows.  The result holds a row for
    each pair of sources, so the list of sources is taken to fit in memory.
    """
    ship_package(docs.sparkSession)
    plain = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    counted = plain.mapInArrow(count_terms, "lang string, source string, term string, n long, texts long")
    merged = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))
    terms = stored(merged.groupBy("lang", "term").agg(
        F.collect_list("source").alias("sources"), F.collect_list("n").alias("counts"), F.sum("texts").alias("texts"))
        .where(F.col("texts") >= least_texts).drop("texts"), "source-terms")
    sources = stored(plain.select("lang", "source").distinct(), "language-sources")
    used = (terms.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("of"))
            .groupBy("lang", F.col("of.sources").alias("source")).agg(F.sum("of.counts").alias("total")))
    sizes = {row.lang: row["count"] for row in terms.groupBy("lang").count().collect()}
    totals = defaultdict(list)
    for row in sources.join(used, ["lang", "source"], "left").orderBy("lang", "source").collect():
        totals[row.lang].append((row.source, row.total or 0))
    groups = {name: ([s for s, _ in own], np.array([n for _, n in own], dtype=np.int64), sizes.get(name, 0))
              for name, own in totals.items()}

    found = terms.select("lang", "term", "sources", "counts").mapInArrow(_compare(groups, top), PART_SCHEMA)
    parts = stored(found, "source-parts")
    summed = parts.where("part = 'pair'").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = (sources.join(sources.withColumnRenamed("source", "item"), "lang").where("source != item")
             .join(summed, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    leading = parts.where("part = 'term'").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(order)).union(leading)
