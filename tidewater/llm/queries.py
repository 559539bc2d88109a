"""Each operator applied to whole tables; every function takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (exact_dedup, html_text, language_id, near_dedup, packing, phrases, sentencepiece_tokens, sharding,
                           source_audit, toxicity, tree_search, url_rules, vector_search)
from tidewater.llm.storage import id_remainder
from tidewater.sources.tables import read_table

#: A document with at least this score counts as toxic.
TOXIC_FROM = 0.7

#: Verdicts on hosts and path starts used by ``url_verdicts``.
URL_RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the url of every page by the longest rule that fits."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    judged = url_rules.judge_urls(pages, url_rules.rule_table(spark, URL_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in one of 40 shards, and say where it goes with one more."""
    return sharding.place_rows(read_table(spark, folder, "documents"), shards=40)


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the row that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"), digest_all=True)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; each piece with the crc32 of its ids."""
    pieces = packing.pack_documents(
        read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a third of all ids is held out from training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(id_remainder("doc_id", 3) != 1))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model, score="score")
    return scored.select("doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Name the language of every document; a fifth of all ids is held out from training."""
    docs = read_table(spark, folder, "documents")
    model = language_id.fit_languages(docs.where(id_remainder("doc_id", 5) != 0))
    named = language_id.identify_languages(docs.select("doc_id", "text"), model, score="score")
    return named.select("doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece token ids of every document, and whether decoding them gives its text back."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        content = file.read()
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = sentencepiece_tokens.round_trips(docs, content)
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", "round_trip")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    extracted = html_text.extract_text(pages)
    return extracted.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose sets of four-word shingles are at least 80 % alike."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), words=4, percent=80)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every 20th embedding, by inner product."""
    return vector_search.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def best_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the highest integer inner product for every 20th one, found exactly."""
    return tree_search.exact_top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64)


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ from each other, and in which terms."""
    return source_audit.audit_sources(read_table(spark, folder, "documents"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 most telling phrases of each language."""
    return phrases.collocations(read_table(spark, folder, "documents"))
