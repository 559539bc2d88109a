"""Collocations against a plain count of every phrase."""

import re
from collections import Counter

import numpy as np

from tidewater.llm import phrases, queries


def brute_force(rows, least, top, most_words=5, absorbed_percent=100):
    counts = {}
    for lang, text in rows:
        own = counts.setdefault("und" if lang is None else lang, Counter())
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            own.update(words[i:i + k] for i in range(len(words)) for k in range(1, most_words + 1) if i + k <= len(words))
    out = []
    for lang, own in counts.items():
        n, scored = sum(c for p, c in own.items() if len(p) == 1), []
        around = Counter()
        for p, c in own.items():
            for part in (p[i:j] for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p)):
                around[part] = max(around[part], c)
        for p, a in own.items():
            if len(p) > 1 and a >= least and 100 * around[p] < absorbed_percent * a:
                score, k = min((1000 * a * n // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, rank + 1, p.decode(), -a, left, right, n, -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def made_up_rows():
    """Invented text: few words, so that phrases repeat and overlap."""
    rng = np.random.default_rng(5)
    words = np.array(["a", "B", "É", "new", "york", "city", "x-1", "the", "日本", "a|b"])
    rows = []
    for i in range(300):
        picked = rng.choice(words, rng.integers(0, 40), p=[.3, .1, .05, .1, .1, .1, .05, .1, .05, .05])
        gaps = rng.choice([" ", "\t ", ", ", ".", "\n"], len(picked), p=[.8, .05, .05, .05, .05])
        rows.append((["en", "de", None][i % 3], "".join(w + g for w, g in zip(picked, gaps))))
    return rows + [("en", None), ("en", ""), (None, " .. "), ("fr", "zz zz zz zz zz zz"), ("und", "new york " * 3000)]


def listed(frame):
    return sorted(tuple(r) for r in frame.collect())


def test_collocations_equal_a_plain_count(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, score int")
    for least, top in ((3, 2000), (8, 5)):
        assert listed(phrases.collocations(docs.repartition(5), least=least, top=top)) == brute_force(rows, least, top)
    assert phrases.collocations(docs.where("false")).count() == 0


def test_crowded_leading_words_are_dealt_by_more_words(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    whole = phrases.route

    def crowded(suffixes, most_words):
        return whole(suffixes, most_words).selectExpr(
            "lang", "phrase", "n", "substring_index(phrase, ' ', 4) head", "4 routed")

    monkeypatch.setattr(phrases, "route", crowded)
    assert listed(phrases.collocations(docs, least=3)) == brute_force(rows, 3, 2000)


def test_suffixes_end_where_no_phrase_can_be_frequent(spark, monkeypatch):
    """Invented text: every pair of ten words is frequent, no three words are."""
    picked = np.random.default_rng(7).choice(list("abcdefghij"), (50, 100))
    docs = spark.createDataFrame([("en", " ".join(row)) for row in picked], "lang string, text string").repartition(3)
    kept, whole = {}, phrases.stored

    def stored(frame, name):
        kept[name] = whole(frame, name)
        return kept[name]

    monkeypatch.setattr(phrases, "stored", stored)
    found = listed(phrases.collocations(docs, least=25))
    assert found == brute_force([tuple(r) for r in docs.collect()], 25, 2000)
    suffixes = [r.phrase for r in kept["suffixes"].collect()]
    assert sorted(suffixes) == sorted(r[2] for r in found)


def test_collocations_of_all_documents(spark, sf_dir):
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("lang", "text").collect()]
    assert listed(queries.document_collocations(spark, sf_dir)) == brute_force(rows, 100, 2000)
