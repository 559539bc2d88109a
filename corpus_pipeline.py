"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns the rows it keeps with all
their columns; the last returns packed pieces.  ``run`` writes every stage's
result as Parquet and reads it again as the next one's input, so a lost
executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.exact_dedup import drop_exact_duplicates
from tidewater.llm.key_filter import without_keys
from tidewater.llm.language_id import UNDETERMINED, fit_languages, identify_languages
from tidewater.llm.near_dedup import near_duplicates
from tidewater.llm.packing import pack_documents
from tidewater.llm.storage import free_name, stored
from tidewater.llm.toxicity import fit_toxicity, score_toxicity
from tidewater.sources.tables import read_table

TOXIC_FROM = 0.7
#: Fewer than packing alone would keep, as executors still hold the memory of earlier stages.
REMEMBERED_WORDS = 200_000


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below ``TOXIC_FROM``."""
    score = free_name(docs, "toxicity")
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, model, score=score).where(F.col(score) < TOXIC_FROM).select(*docs.columns)


def drop_without_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in which a known language is found; texts without letters go."""
    name, score = free_name(docs, "lang_pred"), free_name(docs, "lang_score")
    named = identify_languages(docs, fit_languages(docs), lang_pred=name, score=score)
    return named.where((F.col(name) != UNDETERMINED) & (F.col(score) > 0)).select(*docs.columns)


def drop_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose texts differ at most in white space."""
    return drop_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose five-word shingles are at least 80 % alike."""
    dropped = stored(near_duplicates(docs).where("not kept").select("doc_id").distinct(), "near-duplicates")
    return without_keys(docs, "doc_id", dropped)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents, placed in sequences of 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                          remembered_words=REMEMBERED_WORDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_without_language),
    ("exact duplicates", drop_equal_texts),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
