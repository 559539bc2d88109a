"""Source divergences against a plain computation."""

import re
from collections import Counter, defaultdict

import numpy as np

from tidewater.llm import queries
from tidewater.llm.source_audit import audit_sources, shares


def brute_force(rows, least_texts=3, top=200):
    counts, texts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang, source].update(terms)
        texts[lang].update(set(terms))
    out = []
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in texts[lang].items() if n >= least_texts]
        own = {s: c for (other, s), c in counts.items() if other == lang}

        def share(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        p, q = {s: share(c) for s, c in own.items()}, share(sum(own.values(), Counter()))
        for s in own:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in own if o != s]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                ranked = sorted(found, key=lambda x: (x[0], x[1].encode()))
                out += [(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(ranked[:top])]
    return sorted(out)


def test_divergences_equal_a_plain_computation(spark):
    rng = np.random.default_rng(2)
    words = np.array(["a", "Bee", "É", "über", "don't", "x1y", "日本", "zz"])
    rows = [(["en", "", None][i % 3], ["s", "t", None, "u"][i % 4], " ".join(rng.choice(words, i % 17))) for i in range(90)]
    rows += [("en", "blank", " 12 !"), ("fr", "s", "un deux"), ("fr", "t", None), ("en", "s", "bee " * 5000)]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "lang string, source string, text string, value int")
    assert sorted(tuple(r) for r in audit_sources(docs.repartition(6)).collect()) == brute_force(rows)
    assert [r["rank"] for r in audit_sources(docs, top=1).where("part = 'term' and lang = 'en' and source = 's'").collect()] == [1]
    assert audit_sources(docs.where("false")).count() == 0


def test_shares_stay_exact_beyond_64_bits():
    counts = np.array([[0, 50_000_000_000]])
    totals = np.array([7, 90_000_000_000])
    assert shares(counts, totals, 3).tolist() == [[1 + 10**9 // 10, 1 + 10**9 * 50_000_000_001 // 90_000_000_003]]


def test_divergences_of_all_documents(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("lang", "source", "text").collect()
    got = sorted(tuple(r) for r in queries.source_divergences(spark, sf_dir).collect())
    assert got == brute_force([tuple(r) for r in docs])
