"""Cleaning of a training corpus, from raw documents to a sampled mix, in five stages."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import find_leaks
from tidemark.llm.languages import UNKNOWN, identify_languages
from tidemark.llm.mixing import mix_sources
from tidemark.llm.near_copies import near_copies
from tidemark.llm.secrets import find_secrets, without_spans
from tidemark.session import scratch_path
from tidemark.sources.tables import read_table


#: Scores from which a prediction replaces a given language, for texts of so many characters or more, and
#: below which a text counts as being in no language. Held-out clean texts score 0.99 and more.
SURE, SURE_CHARS, LEAST = 0.99, 50, 0.5


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are in no language, correct wrong languages and fill in missing ones.

    Each half of the documents is judged by what the other half teaches, so that no wrong label
    confirms itself. Null and empty texts and those without a letter go. Repeated rows and null ids
    are kept, and so are languages if there is nothing to learn from.
    """
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    found = identify_languages(docs, half == 1, judge=half == 0).union(identify_languages(docs, half == 0, judge=half == 1))
    known = F.col("lang_pred") != UNKNOWN
    sure = known & (F.col("score") >= SURE) & (F.length("text") >= SURE_CHARS)
    lang = F.when(sure, F.col("lang_pred")).otherwise(F.coalesce("lang", F.when(known, F.col("lang_pred"))))
    return found.where(F.col("text").rlike(r"\p{L}") & (~known | (F.col("score") >= LEAST))).withColumn("lang", lang).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-copies."""
    return docs.join(near_copies(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, exactly or edited."""
    leaked = find_leaks(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    found = find_secrets(docs).withColumn("text", without_spans(F.col("text"), F.col("secret_spans")))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def draw_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics meet their target shares of tokens."""
    return mix_sources(docs).where("sampled").drop("sampled")


STAGES = [
    ("language", keep_languages),
    ("near-copies", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mix", draw_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a data folder after all stages, each written and read again."""
    docs, folder = read_table(spark, data_dir, "documents"), scratch_path(spark, f"corpus-{uuid.uuid4()}")
    for k, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(k))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
