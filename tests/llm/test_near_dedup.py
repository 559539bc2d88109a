"""Near duplicates against all pairs of small made-up documents."""

import random
import re

import numpy as np

from tidewater.llm import queries
from tidewater.llm.components import connected_components
from tidewater.llm.near_dedup import near_duplicates, signatures


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


def all_pairs(rows, n, percent=80):
    sets = {d: shingles(t, n) for d, t in rows if d is not None}
    parent = {d: d for d in sets}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return {d: (len(sets[d]), root(d), root(d) == d) for d in ids}


def test_components_equal_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    rows = []
    for group in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([3, 8, 40, 400]))]
        for _ in range(8):
            copy = base[:]
            for _ in range(rng.randrange(0, max(1, len(base) // 25) + 1)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), " ".join(copy).title() if group % 2 else "\n".join(copy)))
    rows += [(900, None), (901, ""), (902, " \t"), (903, "one"), (904, "One "), (905, "long text " * 50_000),
             (906, "long text " * 49_000)]
    frame = spark.createDataFrame([*rows, (None, "one"), rows[3]], "doc_id long, text string").selectExpr("*", "1 as id")
    got = near_duplicates(frame, words=4).collect()
    assert len(got) == len(rows) + 2
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None} == all_pairs(rows, 4)
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]
    assert near_duplicates(frame.where("false")).count() == 0


def edited_copies(rng, base, copies, most):
    for _ in range(copies):
        copy = base[:]
        for at in rng.sample(range(len(base)), rng.randint(1, most)):
            copy[at] = f"new{rng.randrange(10**9)}"
        yield " ".join(copy)


def test_copies_around_an_original_with_a_middle_id_are_joined(spark):
    rng = random.Random(7)
    base = [f"w{rng.randrange(5000)}" for _ in range(300)]
    texts = list(edited_copies(rng, base, 400, 7))
    rows = list(enumerate([*texts[:200], " ".join(base), *texts[200:]]))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=4).collect()
    assert {r.component_id for r in got} == {0}


def test_links_between_copies_far_from_the_original_are_found(spark):
    rng = random.Random(8)
    base = [f"w{rng.randrange(5000)}" for _ in range(300)]
    texts = [" ".join(base), *edited_copies(rng, base, 60, 14)]
    for far in edited_copies(rng, base, 8, 14):
        words = far.split()
        words[::20] = [f"far{rng.randrange(10**9)}" for _ in words[::20]]
        texts += [" ".join(words), *edited_copies(rng, words, 2, 5)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=4).collect()
    want = all_pairs(rows, 4)
    assert len({component for _, component, _ in want.values()}) > 5
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == want


def test_short_texts_with_one_word_more_are_linked(spark):
    rows = []
    for pair in range(300):
        words = [f"p{pair}w{k}" for k in range(8)]
        rows += [(2 * pair, " ".join(words[:7])), (2 * pair + 1, " ".join(words))]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=4).collect()
    assert [r.doc_id for r in got if r.component_id != r.doc_id // 2 * 2] == []


def test_all_documents_get_their_component(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    got = queries.near_duplicate_documents(spark, small_dir).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == all_pairs(rows, 4)


def test_signatures_match_as_often_as_sets_overlap():
    rng = np.random.default_rng(6)
    for size in (5, 60, 3000):
        rates = []
        for _ in range(30):
            pool = rng.integers(0, 1 << 63, size * 6 // 5, dtype=np.int64).astype(np.uint64) * np.uint64(2)
            a, b = np.sort(pool[:size]), np.sort(pool[-size:])
            one, two = signatures([a, b])
            rates.append((one == two).mean() - len(np.intersect1d(a, b)) / len(np.union1d(a, b)))
        assert abs(np.mean(rates)) < 0.05


def test_components_of_long_paths(spark):
    edges = spark.range(200).selectExpr("id as a", "if(id % 50 = 49, id, id + 1) as b")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {n: n // 50 * 50 for n in range(200)}
