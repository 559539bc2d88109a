"""Exact duplicates, url rules and sharding against plain Python on small made-up rows."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

from tidewater.llm import queries
from tidewater.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tidewater.llm.sharding import Shard, place_rows, regular_tree
from tidewater.llm.url_rules import judge_urls, rule_table

SPACES = re.compile(r"[\x20\x09-\x0D]")
LONG = "word " * 40_000
TEXTS = [
    (1, "a b c"), (2, "ab\tc"), (3, "abc   "), (4, ""), (5, None), (6, " \n\x0b"), (7, "abc "), (8, LONG),
    (9, LONG.replace(" ", "\r\n")), (10, "x" * 300 + "1"), (11, "x" * 300 + "2"), (12, "x" * 300 + "1"), (13, "solo"),
    (None, "a bc"), (14, "same row"), (14, "same row"), (15, "same row"), (14, "other text"),
]


def expected_groups(rows):
    groups = defaultdict(list)
    for i, (doc, text) in enumerate(rows):
        groups[SPACES.sub("", text or "")].append((-len(text or ""), doc is None, doc or 0, i))
    out = []
    for body, members in groups.items():
        first = min(members)
        for m in members:
            out.append((rows[m[3]][0], rows[first[3]][0], len(members),
                        hashlib.sha256(body.encode()).hexdigest()))
    return Counter(out), sum(1 for _ in groups)


def test_exact_duplicates_equal_a_plain_grouping(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").selectExpr("*", "1 as keep_id", "2 as body")
    rows = exact_duplicates(docs, digest_all=True).collect()
    want, groups = expected_groups(TEXTS)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == want
    kept = [r for r in rows if r.kept]
    assert len(kept) == groups and all(r.doc_id == r.keep_id for r in kept)


def test_dropping_duplicates_leaves_one_whole_row_of_each_group(spark):
    docs = spark.createDataFrame([(d, t, "en") for d, t in TEXTS], "doc_id long, text string, row_tag string")
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    rows = left.collect()
    assert len(rows) == expected_groups(TEXTS)[1]
    assert Counter(SPACES.sub("", r.text or "") for r in rows).most_common(1)[0][1] == 1
    assert drop_exact_duplicates(docs.where("false")).count() == 0


def test_every_document_gets_its_group(spark, sf_dir):
    rows = queries.equal_texts(spark, sf_dir).collect()
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()]
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == expected_groups(texts)[0]


URLS = [
    "https://a.example.net/en/1", "https://a.example.net/EN/1", "http://x.NET/", "http://x.net", "http://net/q?a#b",
    "https://example.com/de/7?x=1", "https://notexample.com/de/7", "https://b.example.com/fr/", "ftp://w.org/fr/1#t",
    "no scheme", "", None, "http://x.net/?u=http://example.org/fr/", "http://", "http://" + "a." * 3000 + "net/p",
    "http://Ä.Example.NET/en/", "http://x.net/", "http://x.net/",
]


def expected_verdict(url, rules, default="allow"):
    m = re.search(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1], m[2]) if m else ("", "")
    host = re.sub("[A-Z]", lambda c: c[0].lower(), host)
    fits = []
    for rule, verdict in rules:
        h, slash, p = rule.partition("/")
        if (host == h or host.endswith("." + h)) and path.startswith(slash + p):
            fits.append((len(rule), rule, verdict))
    best = max(fits, default=(0, None, default))
    return host, path, best[1], best[2]


def test_url_rules_equal_a_plain_scan_of_all_rules(spark):
    rules = [*queries.URL_RULES, ("x.net/?", "allow"), ("example.net/e", "block")]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(URLS)], "page_id long, url string, rule string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rule_table(spark, rules)).collect()}
    assert got == {i: expected_verdict(u, rules) for i, u in enumerate(URLS)}
    assert judge_urls(pages.where("false"), rule_table(spark, rules)).count() == 0
    without = judge_urls(pages, rule_table(spark, rules).where("false")).collect()
    assert len(without) == len(URLS) and all(r.rule is None and r.verdict == "allow" for r in without)


def test_every_page_is_judged(spark, sf_dir):
    got = sorted(tuple(r) for r in queries.url_verdicts(spark, sf_dir).collect())
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").collect()
    assert got == sorted((p.page_id, *expected_verdict(p.url, queries.URL_RULES)) for p in pages)


def test_one_more_shard_takes_rows_only_into_itself(spark):
    docs = spark.range(40_000).selectExpr("id as doc_id", "if(id % 5 = 0, null, repeat('é', int(id % 9))) as text",
                                          "'x' as shard")
    rows = place_rows(docs, shards=40).collect()
    assert len(rows) == 40_000
    slots, moved = defaultdict(list), 0
    for r in rows:
        text = b"" if r.doc_id % 5 == 0 else ("é" * (r.doc_id % 9)).encode()
        assert (r.size, r.text_crc32, r.law) == (len(text) + 16, zlib.crc32(text), "key")
        assert r.grown_shard in (r.shard, 40)
        moved += r.grown_shard == 40
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(abs(len(s) - 1000) < 5 * math.sqrt(1000) for s in slots.values())
    assert abs(moved - 40_000 / 41) < 5 * math.sqrt(1000)


def test_growing_again_and_again_moves_rows_only_into_new_shards(spark):
    docs = spark.range(5000).selectExpr("id as doc_id", "'x' as text")
    for shards, founded in ((40, 40), (41, 40), (44, 40), (3, 3), (5, 3)):
        today = {r.doc_id: (r.shard, r.grown_shard) for r in place_rows(docs, shards, founded=founded).collect()}
        later = {r.doc_id: r.shard for r in place_rows(docs, shards + 1, founded=founded).collect()}
        assert all(later[d] == grown and grown in (shard, shards) for d, (shard, grown) in today.items())
        assert any(grown == shards for _, grown in today.values())


def test_weights_set_the_shares_and_confine_movement(spark):
    from tidewater.llm.sharding import shard_of
    from pyspark.sql import functions as F
    tree = [Shard(0, 0, 0, 1.0), Shard(1, 0, 1, 2.0), Shard(2, 1, 0, 3.0), Shard(3, 2, 0, 0.0)]
    heavier = [*tree[:2], Shard(2, 1, 0, 6.0)]
    rows = spark.range(30_000).select(shard_of(F.col("id"), tree).alias("a"), shard_of(F.col("id"), heavier).alias("b")).collect()
    share = Counter(r.a for r in rows)
    assert set(share) == {0, 1, 2}
    assert all(abs(share[n] / 30_000 - w / 6) < 0.02 for n, w in enumerate((1, 2, 3)))
    assert all(r.b in (r.a, 2) for r in rows)


def test_odd_keys_are_placed(spark):
    docs = spark.createDataFrame([(None, None), (None, "a"), (7, "b"), (7, "b")], "doc_id long, text string")
    rows = place_rows(docs, shards=3).collect()
    assert len(rows) == 4 and len({(r.shard, r.slot) for r in rows}) == 4
    assert place_rows(docs.where("false")).count() == 0
    assert len(regular_tree(9)) == 9
