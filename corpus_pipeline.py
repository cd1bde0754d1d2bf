"""Prepare a corpus for training: five stages over the table `documents`.

Each stage takes (spark, docs, source_dir), works on all that the one before it kept,
and is written as Parquet and read again.  All but the last return the
columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.columns import free_name
from starmart.llm.jobs import new_folder, tokenizer_file
from starmart.llm.mixing import mix_sources
from starmart.llm.near_duplicates import keep_one_of_each
from starmart.llm.pieces import encode_documents
from starmart.llm.secrets import mask_secrets
from starmart.llm.toxicity import REJECTED_FROM, fit_toxicity, score_toxicity


def reject_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that a classifier learnt from the table `labels` does not call toxic."""
    labels = spark.read.parquet(f"{source_dir.rstrip('/')}/labels.parquet")
    score = free_name(docs, "toxicity")
    scored = score_toxicity(docs, fit_toxicity(docs, labels), score)
    return scored.filter(F.col(score) < REJECTED_FROM).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with a mask in place of each secret."""
    return mask_secrets(docs, new_folder(spark, "secret-ledger"))


def balance_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it: not at all, once or twice."""
    row = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])
    key, copies = free_name(docs, "key"), free_name(docs, "copies")
    taken = mix_sources(docs, key=row).groupBy(F.col("key").alias(key)).agg(F.sum("copies").alias(copies))
    # Rows that are equal in every column share their copies.
    once = docs.withColumn(key, row).join(taken.filter(F.col(copies) > 0), key).dropDuplicates([key])
    return once.withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """doc_id with the ids of its subword pieces, their number, and a digest of the text they decode to."""
    encoded = encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", "n_tokens", "ids", "decoded_sha256")


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", remove_secrets),
    ("source mix", balance_sources),
    ("subword pieces", encode_pieces),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` of a folder."""
    folder = new_folder(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
