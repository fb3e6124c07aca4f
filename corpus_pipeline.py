"""From raw documents to training sequences in five stages.

Documents without a recognisable language go, one of each group of near-duplicates
stays, later copies of long passages are cut out, personal data is replaced by
placeholders, and the rest is packed into sequences. Every stage is written as
Parquet and read back by the next, so a failed run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayscore.llm import language, near_duplicates, packing, personal_data, repeated_passages
from relayscore.llm.frames import written
from relayscore.llm.queries import documents, tokenizer_file


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told, with missing language labels filled in."""
    return language.keep_identified(docs, language.fit(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates.

    Of several rows with the same doc_id and text one stays. Documents without a
    doc_id can't be named by a group: they all stay, except for equal texts among them.
    """
    groups = near_duplicates.near_duplicate_groups(docs)
    row = ["doc_id", "text_hash"]
    kept = groups.where("kept and doc_id is not null").groupBy(row).agg(F.count("*").alias("n_rows"))
    # Only equal rows are compared by their texts, so the others aren't shuffled for it.
    repeated = written(kept.where("n_rows > 1").select(row), "repeated-rows")
    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    once = hashed.join(kept.where("n_rows = 1"), row, "left_semi")
    several = hashed.join(repeated, row, "left_semi").unionByName(hashed.where("doc_id is null"))
    return once.unionByName(several.dropDuplicates(["doc_id", "text"])).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier document has."""
    return _with_length(repeated_passages.remove_repeated_passages(docs, repeated_passages.find_repeated_passages(docs)))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by placeholders."""
    return _with_length(personal_data.redact(docs, personal_data.find_personal_data(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the training sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json").decode())


STAGES = [
    ("language", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
