"""Named corpus queries over a folder of tables.

Each function takes a session and the folder that holds the tables ``documents``,
``embeddings`` and ``pages`` and runs one operator over a whole table. Tokenizer
files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayscore.llm import (
    compression_bands,
    embedding_whitening,
    hidden_markov,
    inner_product_search,
    language,
    near_duplicates,
    packing,
    personal_data,
    piece_codec,
    repeated_passages,
    secret_scan,
    url_rules,
)

URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of e-mail and IP addresses, cards and phone numbers in each document.

    The counts and ``base_sha256`` cover the spans of the usual forms, ``spans``
    those learned from context as well.
    """
    found = personal_data.find_personal_data(documents(spark, folder))
    return found.withColumn("spans", personal_data.span_list(F.col("found"))).drop("found", "row_id")


def identify_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones."""
    docs = documents(spark, folder)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    found = language.identify(docs, language.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def whole_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """(vec_id, vector) of the embeddings in steps of 1/256, without those that hold a null or aren't finite."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    real = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    return vectors.where(real).select("vec_id", whole.alias("vector"))


def most_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others, in steps of 1/256."""
    return inner_product_search.top_k(whole_vectors(spark, folder), F.col("vec_id") % 50 == 0)


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's place along the four directions in which the vectors differ most, with a variance of 1 each."""
    return embedding_whitening.whiten(whole_vectors(spark, folder))


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to a word model of six sevenths of them."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    return hidden_markov.score_texts(documents(spark, folder), held_out)


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Possible secrets in all documents, with the forest's verdict."""
    return secret_scan.scan_secrets(documents(spark, folder).select("doc_id", "text", F.col("source").alias("path")))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, line and compression figures of each document and whether to keep it."""
    return compression_bands.judge_quality(documents(spark, folder))


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of each document, by chunk, and the text that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    return piece_codec.decode(piece_codec.encode(documents(spark, folder), model), model)


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of up to 2,048 tokens."""
    return packing.pack_documents(documents(spark, folder), tokenizer_file("byte_bpe_50k.json").decode())


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL of each page is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(spark.read.parquet(f"{folder}/pages.parquet"), rules)


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has, with their earliest copy."""
    return repeated_passages.find_repeated_passages(documents(spark, folder))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of each document and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(documents(spark, folder))
