"""Language, toxicity, SentencePiece and page text on small rows made up for the test, and held-out accuracy."""

import math
import os
import struct
import time
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from tidewater.llm import queries
from tidewater.llm.html_text import extract_text, main_text
from tidewater.llm.language_id import build_filter, fit_languages, identify_languages
from tidewater.llm.sentencepiece_tokens import PROBES, PieceEncoder, decode_pieces, encode_pieces, round_trips, verify_parity
from tidewater.llm.toxicity import fit_toxicity, fit_weights, score_toxicity

PIECES = open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read()


def test_held_out_languages_are_named(spark, sf_dir):
    got = {r.doc_id: r for r in queries.document_languages(spark, sf_dir).collect()}
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").collect()
    assert len(got) == len(docs) and all(0 <= r.score <= 1 for r in got.values())
    held = [d for d in docs if got[d.doc_id].held_out]
    assert len(held) > 100 and np.mean([got[d.doc_id].lang_pred == d.lang for d in held]) > 0.97


def test_odd_texts_get_a_language_or_none(spark):
    known = [(i, "the cat and the hat", "en") for i in range(5)] + [(i, "über größe und straße", "de") for i in range(5, 10)]
    known += [(10, None, "en"), (11, "text", None)]
    docs = spark.createDataFrame(known, "doc_id long, text string, lang string")
    model = fit_languages(docs)
    odd = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "12 !?", 1), (4, "the cat", 1), (4, "the cat", 1),
                                 (5, "straße " * 100_000, 1)], "id long, text string, lang_score int")
    got = sorted((r.id, r.lang_pred) for r in identify_languages(odd, model).collect())
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (5, "de")]
    untrained = fit_languages(docs.where("false"))
    assert {r.lang_pred for r in identify_languages(odd, untrained).collect()} == {"und"}


def test_filter_returns_every_language_of_a_gram():
    rng = np.random.default_rng(1)
    grams = rng.integers(0, 1 << 62, 4000).astype(np.uint64)
    members = rng.integers(0, 70, 4000)
    model = build_filter([f"{k:02}" for k in range(70)], grams, members)
    shares = model.shares(grams, np.arange(4000), 4000)
    assert (shares[np.arange(4000), members] > 0.99).all()
    assert (shares > 0.5).sum() < 4000 * 1.05


def test_held_out_toxic_documents_are_found(spark, sf_dir):
    scores = {r.doc_id: r for r in queries.toxicity_scores(spark, sf_dir).collect()}
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").collect()
    held = [(scores[r.doc_id], r.toxic) for r in labels if scores[r.doc_id].held_out]
    toxic = [s.predicted for s, t in held if t]
    clean = [s.predicted for s, t in held if not t]
    assert np.mean(toxic) > 0.7 and np.mean(clean) < 0.02
    assert all(0 <= s.score <= 1 and s.predicted == (s.score >= 0.7) for s in scores.values())


def test_risk_corrects_for_hidden_toxic_texts():
    rng = np.random.default_rng(2)
    hidden = rng.random(4000) < 0.3
    unlabelled = [np.array([0] if h else [1]) for h in hidden]
    weights, bias = fit_weights([np.array([0])] * 200, unlabelled, 2, prior=0.3)
    assert weights[0] + bias > 2 and weights[1] + bias < -2


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(i, "awful words" if i % 4 == 0 else "kind words") for i in range(80)] + [(None, "x")],
                                 "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "if(doc_id % 4 = 0, 1, 0) as toxic")
    model = fit_toxicity(docs, labels.union(labels))
    odd = spark.createDataFrame([(None, 1), ("", 1), ("Awful " * 200_000, 1), ("kind", 1)], "text string, toxicity int")
    got = [r.toxicity for r in score_toxicity(odd, model).collect()]
    assert got[2] > 0.7 and max(got[0], got[1], got[3]) < 0.3
    for empty in (fit_toxicity(docs, labels.where("false")), fit_toxicity(docs, labels.where("toxic = 0"))):
        assert max(r.toxicity for r in score_toxicity(odd, empty).collect()) < 0.01


def test_rebuilt_tokenizer_equals_sentencepiece(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("text")
    texts = [r.text for r in docs.collect()]
    verify_parity(PieceEncoder(PIECES), PIECES, [*PROBES, *texts])
    odd = spark.createDataFrame([(t, [1]) for t in [None, "", "word " * 50_000, *PROBES]],
                                "text string, token_ids array<int>")
    original = SentencePieceProcessor(model_proto=PIECES)
    for row in decode_pieces(encode_pieces(odd, PIECES), PIECES, text="decoded").collect():
        ids = original.encode(row.text or "")
        assert (row.token_ids, row.decoded) == (ids, original.decode(ids))
    with pytest.raises(ValueError):
        verify_parity(PieceEncoder(PIECES.replace("▁the".encode(), "▁thq".encode())), PIECES, ["the theme"])


def wire(number, value):
    """One protobuf field: an int, a 32-bit float or bytes."""
    def varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)

    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def unigram_model(texts, byte_fallback, single_spaces):
    """A model file whose scores are the logarithms of how often each piece occurs in ``texts``."""
    counts = Counter(w[i:i + n] for t in texts for w in (f"▁{w}" for w in t.split()) for i in range(len(w))
                     for n in range(1, min(7, len(w) - i + 1)))
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)]
    pieces += [(f"<0x{b:02X}>", 0.0, 6) for b in range(256)] if byte_fallback else []
    common = dict(counts.most_common(2000)) | {c: 1 for c in "<>0x41/" if c not in counts} | {"0x": 1, "x4": 1}
    pieces += [(p, math.log(n / counts.total()), 1) for p, n in common.items()]
    body = b"".join(wire(1, wire(1, p.encode()) + wire(2, score) + wire(3, kind)) for p, score, kind in pieces)
    return body + wire(2, wire(3, 1) + wire(35, int(byte_fallback))) + wire(3, wire(3, 1) + wire(4, int(single_spaces)))


def test_unigram_models_equal_sentencepiece(spark, small_dir):
    texts = [t or "" for t in pq.read_table(f"{small_dir}/documents.parquet", columns=["text"])["text"].to_pylist()]
    for byte_fallback in (True, False):
        for single_spaces in (True, False):
            content = unigram_model(texts, byte_fallback, single_spaces)
            original = SentencePieceProcessor(model_proto=content)
            plain, compared = PieceEncoder(content), PieceEncoder(content, compare=True)
            verify_parity(plain, content, [*PROBES, *texts])
            assert all(e.tolist() == original.encode(t) for t, e in zip(texts, compared.encode(texts), strict=True))
            assert all(plain.encode([t])[0].tolist() == original.encode(t) for t in PROBES)
            assert np.mean([e.tolist() == original.encode(t) for t, e in zip(texts, plain.encode(texts), strict=True)]) > 0.9
    rows = encode_pieces(spark.createDataFrame([(t,) for t in PROBES], "text string"), content).collect()
    assert [r.token_ids for r in rows] == [original.encode(t) for t in PROBES]
    changed = PieceEncoder(unigram_model(texts[:20], False, True))
    with pytest.raises(ValueError):
        verify_parity(changed, content, texts)


def test_round_trips_come_in_one_pass(spark):
    rows = [None, "", "x", "word " * 5000, *PROBES]
    docs = spark.createDataFrame([(t, 1) for t in rows], "text string, coded int")
    original = SentencePieceProcessor(model_proto=PIECES)
    got = round_trips(docs, PIECES)
    assert got.columns == ["text", "coded", "token_ids", "round_trip"]
    for row in got.collect():
        ids = original.encode(row.text or "")
        assert (row.token_ids, row.round_trip, row.coded) == (ids, original.decode(ids) == (row.text or ""), 1)


def test_every_new_word_is_compared_with_sentencepiece(small_dir):
    texts = pq.read_table(f"{small_dir}/documents.parquet", columns=["text"])["text"].to_pylist()
    original = SentencePieceProcessor(model_proto=PIECES)
    encoder = PieceEncoder(PIECES, compare=True)
    for text in [*PROBES, "in text ▁ ▁▁ marker", *texts]:
        assert encoder.encode([text or ""])[0].tolist() == original.encode(text or "")
    changed = PieceEncoder(PIECES.replace("▁the".encode(), "▁thq".encode()), compare=True)
    changed.original = original
    with pytest.raises(ValueError):
        changed.encode(["some words and the theme"])


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header><a href=/>Site</a> Daily news of the town</header><nav><ul><li><a href=1>One</a></li></ul></nav>
<div class="cookie-notice">We use cookies and you accept the use of them on this site and on all of its pages.</div>
<!-- <p>hidden</p> --><article><h1>Fish &amp; chips</h1><p>It is&nbsp;the   best
<b>dish</b>.<br>Really.<p>Unclosed<div class="ad">Buy the new car that is the best of all cars in the world today.</div>
<aside>More of the same for you and for all of the others that read on.</aside>
<blockquote>A &lt;quote&gt;</blockquote></article>
<section id="comments"><p>I think that this is the worst of all the articles that I have read on the site.</p></section>
<form>Name <input> and the rest of it</form><footer>&copy; all of the rights are with us</footer></body></html>"""


def test_page_text_leaves_out_what_surrounds_the_article(spark):
    want = "Fish & chips\n\nIt is the best dish. Really.\n\nUnclosed\n\nA <quote>"
    assert main_text(PAGE) == want
    plain = "<div><h2>Head</h2><p>" + "the man and the sea are in it " * 9 + "</p><p>Short.</p></div><ul><li><a>x</a></ul>"
    assert main_text(plain).startswith("Head\n\nthe man") and main_text(plain).endswith("\n\nShort.")
    pages = spark.createDataFrame([(PAGE, "old"), (PAGE, "old"), (None, ""), ("", ""), ("<<>< a < b", ""),
                                   ("<p>" + "the word is " * 200_000, "")], "html string, text string")
    got = [r.text for r in extract_text(pages).collect()]
    assert got[:4] == [want, want, "", ""] and len(got[5]) == 12 * 200_000 - 1


def test_names_of_wrappers_do_not_hide_the_article():
    story = "The harbour was quiet and the boats of the town were on their way to the sea before the sun was up. " * 4
    for name in ("has-sidebar", "no-sidebar", "hidden-xs", "search-results"):
        for tag in ("article", "div"):
            page = f'<div class="{name}"><{tag}><p>{story}</p></{tag}></div><div class="comments"><article><p>{story}!</p></article></div>'
            assert main_text(page) == story.strip(), (name, tag)
    assert main_text(f"<article><p>Up <svg/> and</p><p>{story}</p></article>") == f"Up and\n\n{story.strip()}"


def test_density_decides_inside_articles_too():
    story = "The harbour was quiet and the boats of the town were on their way to the sea before the sun was up."
    links = "".join(f"<li><a href={n}>Another story {n}</a></li>" for n in range(5))
    body = f"<h1>Boats</h1><p>{story}</p><ul>{links}</ul><p>Short.</p><ul><li>Salt</li><li>Rope</li></ul><p>End.</p>"
    want = "\n\n".join(["Boats", story, "Short.", "Salt", "Rope", "End."])
    for tag in ("article", "div", "main", "section"):
        page = f"<nav><a href=/>Home</a></nav><{tag}>{body}</{tag}><footer><p>All rights</p><p>Imprint</p></footer>"
        assert main_text(page) == want, tag
    short = "<h1>Note</h1><p>Closed.</p>"
    assert {main_text(f"<{t}>{short}</{t}><footer>Imprint</footer>") for t in ("article", "div")} == {"Note\n\nClosed."}


def test_pages_give_the_same_text_without_the_article_tag(sf_dir):
    pages = pq.read_table(f"{sf_dir}/pages.parquet", columns=["html"])["html"].to_pylist()
    assert all(main_text(p) == main_text(p.replace("<article>", "<div>").replace("</article>", "</div>")) for p in pages)


def test_open_quotes_and_tags_take_linear_time():
    start = time.process_time()
    for piece in ('<a "', "<a '\"", "<script ", "</", "<svg ", "<!", '<p x="'):
        main_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 20


def test_linked_headlines_and_other_languages_are_kept():
    headline = "The long headline of an article that links to its own page"
    assert main_text(f"<article><h1><a href=/a>{headline}</a></h1><p>Body text.</p></article>") == f"{headline}\n\nBody text."
    finnish = ["Kaupungin vanha kirjasto avattiin uudelleen maanantaina pitkän remontin jälkeen.",
               "Kävijöitä saapui heti aamulla satoja, ja monet lainasivat useita kirjoja kotiin."]
    page = "<nav><a href=/>Etusivu</a></nav><div><p>" + "</p><p>".join(finnish) + "</p></div><footer>Yhteystiedot</footer>"
    assert main_text(page) == "\n\n".join(finnish)


def test_every_paragraph_of_every_article_is_extracted(spark, sf_dir):
    import html
    import re

    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf_dir}/pages.parquet").collect()}
    for row in queries.page_texts(spark, sf_dir).collect():
        article = re.search(r"(?s)<article>(.*)</article>", pages[row.page_id])[1]
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split("</?(?:h1|p)>", article)]
        assert row.text == "\n\n".join(b for b in blocks if b) and row.n_chars == len(row.text)
