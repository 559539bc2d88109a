"""Packed sequences hold every token once, in order, with little padding."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tidewater.llm.packing import best_cuts, pack_documents, padded_length

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(docs, pieces, length=2048):
    tokenizer = Tokenizer.from_file(PATH)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, dtype="<u4").tolist()
        assert len(ids) == p.length > 0
        by_doc[p.doc_id].append((p.start, ids, p.doc_tokens))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for doc, text in docs:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        parts = sorted(by_doc.pop(doc))
        assert [s for s, _, _ in parts] == [sum(len(i) for _, i, _ in parts[:k]) for k in range(len(parts))]
        assert [x for _, i, _ in parts for x in i] == want and {t for *_, t in parts} == {len(want)}
    assert not by_doc
    total = padded = 0
    for parts in by_sequence.values():
        size = 0
        for offset, n in sorted(parts):
            assert offset == size
            size += n
        assert size <= length
        total, padded = total + size, padded + padded_length(size, length)
    return padded / total - 1


def test_odd_texts_are_packed_whole(spark):
    texts = [None, "", "  \n", "One. Two! <|endoftext|> three?", "no marks at all " * 3000, "a\x1cb c\u0085d é",
             "Short one.", "Short one.", "word. " * 20_000, "x" * 9000]
    docs = list(enumerate(texts))
    frame = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, offset string")
    assert check(docs, pack_documents(frame.coalesce(1), PATH).collect()) < 0.01
    check(docs, pack_documents(frame.repartition(3), PATH, length=64).collect(), 64)
    assert pack_documents(frame.where("false"), PATH).count() == 0


def test_all_documents_are_packed_with_little_padding(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    padding = check([(r.doc_id, r.text) for r in docs.collect()], pack_documents(docs, PATH).collect())
    assert padding < 0.01


def test_cuts_cost_least_of_all_choices():
    rng = np.random.default_rng(3)
    for _ in range(50):
        cuts = np.concatenate([[0], np.cumsum(rng.integers(1, 9, 12))])
        penalties = rng.integers(0, 5, len(cuts)).astype(float)
        least = [0.0] + [np.inf] * 12
        for j in range(1, 13):
            least[j] = min(least[i] + 16 - (cuts[j] - cuts[i]) + penalties[j]
                           for i in range(j) if cuts[j] - cuts[i] <= 16)
        path = best_cuts(cuts, penalties, 16)
        cost = sum(16 - (b - a) + penalties[list(cuts).index(b)] for a, b in zip([0, *path], path))
        assert path[-1] == cuts[-1] and cost == least[-1]


def test_forgetting_words_changes_no_piece(spark):
    frame = spark.range(200).selectExpr("id", "concat_ws(' ', transform(sequence(0, 3000), k -> concat('w', id * k))) AS text").coalesce(1)
    few, many = (pack_documents(frame, PATH, doc_id="id", remembered_words=n).collect() for n in (1, 600_000))
    assert few == many
