"""From raw documents to token ids for training, stage by stage.

Each stage reads what the one before it wrote. A run that is given the folder of a stopped one goes on after its last
whole stage. Documents without any letter, null and empty ones included, leave in the first stage; each later stage also takes
them, and tables without rows. Repeated rows count as documents of their own, except where their ids decide.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.llm.bpe import encoded_texts
from stocklens.llm.fingerprints import near_duplicates
from stocklens.llm.jobs import tokenizer_file
from stocklens.llm.language import UNKNOWN, language_of, trained_network
from stocklens.llm.mixing import mixed
from stocklens.llm.repeated_lines import without_repeated_lines
from stocklens.session import state_path

# Texts in two languages may have a low score too, so only what fits no language at all is rejected.
MIN_LANGUAGE_SCORE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach, which then is their ``lang``."""
    found = language_of(trained_network(docs))(F.col("text"))
    judged = docs.select(F.struct(*(f"`{name}`" for name in docs.columns)).alias("doc"), found.alias("found"))
    kept = judged.where((F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") >= MIN_LANGUAGE_SCORE))
    return kept.select(*((F.col("found.lang_pred") if name == "lang" else F.col("doc")[name]).alias(name) for name in docs.columns))


def no_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without lines that nearly repeat an earlier line. ``n_chars`` follows the text."""
    return without_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def no_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of linked documents, the one with the smallest id."""
    groups = near_duplicates(docs, shingle_words=4, max_bits=4)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One epoch in which a source's share follows the square root of its size."""
    return mixed(docs, exponent=0.5)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text that they stand for."""
    return encoded_texts(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("known language", known_language),
    ("no repeated lines", no_repeated_lines),
    ("no near duplicates", no_near_duplicates),
    ("mixed sources", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each result is stored in ``work``.

    Without ``work``, a new folder below the cluster's shared one is taken. Stages that an earlier run finished there aren't
    repeated, so keep one such folder for each state of the documents.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = work or state_path(spark, f"corpus-{uuid.uuid4().hex}")
    for place, (_, stage) in enumerate(STAGES):
        finished = f"{work}/{place}-finished"
        name = _named(spark, finished)
        if name is None:
            name = f"{place}-{uuid.uuid4().hex}"
            stage(spark, docs, folder).write.parquet(f"{work}/{name}")
            spark.createDataFrame([(name,)], "name string").coalesce(1).write.mode("append").parquet(finished)
        docs = spark.read.parquet(f"{work}/{name}")
    return docs


def _named(spark: SparkSession, finished: str) -> str | None:
    """The stored result that a finished stage left word of, if it did."""
    try:
        row = spark.read.schema("name string").parquet(finished).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return row and row["name"]
