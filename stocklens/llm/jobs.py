"""Jobs over the stored tables: each reads whole tables from a folder and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.llm.bpe import encoded_texts
from stocklens.llm.embeddings import similar_vectors
from stocklens.llm.exact_duplicates import exact_duplicates
from stocklens.llm.fingerprints import near_duplicates
from stocklens.llm.language import languages, trained_network
from stocklens.llm.language_model import text_scores
from stocklens.llm.mixing import mixed
from stocklens.llm.passages import repeated_passages
from stocklens.llm.ranked_search import ranked_search
from stocklens.llm.repeated_lines import repeated_lines
from stocklens.llm.token_counts import token_counts


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A published vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have the same text, and which one of each such group stays."""
    return exact_duplicates(_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of four-word shingles differ in four bits or fewer."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as counts and digests."""
    encoded = encoded_texts(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many words and tokens each document has, to plan what a training run will read."""
    return token_counts(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def learnable(docs: DataFrame) -> DataFrame:
    """Two thirds of the documents, chosen by id, from which the language network learns; the rest tests it."""
    return docs.where(~held_out())


def held_out() -> Column:
    """Whether a document is kept from the language network's training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a network that learned from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    found = languages(docs, trained_network(learnable(docs)))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """One epoch of documents in which large sources are held back: shares follow the root of a source's size."""
    return mixed(_table(spark, folder, "documents"), exponent=0.5)


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors linked by a cosine of 0.9 or more."""
    return similar_vectors(_table(spark, folder, "embeddings"), min_cosine=0.9)


def near_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of documents that share four fifths of their words with another line: their classes, and which of them go."""
    return repeated_lines(_table(spark, folder, "documents"), min_similarity=0.8)


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of fifty words or more that an earlier document has too, nearly or exactly."""
    return repeated_passages(_table(spark, folder, "documents"), min_words=50, min_similarity=0.8)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best, to find training text that gives answers away."""
    return ranked_search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), best=50)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document's text is under a language model that learned from six sevenths of them, chosen by id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scores = text_scores(_table(spark, folder, "documents"), learned=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
