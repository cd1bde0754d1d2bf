"""The text operators as jobs of ``(spark, source_dir)`` over the tables of a folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import secrets
from starmart.llm.divergence import judge_documents
from starmart.llm.languages import fit_languages, identify_languages
from starmart.llm.lattice import score_documents
from starmart.llm.licences import find_licences
from starmart.llm.mixing import mix_sources
from starmart.llm.near_duplicates import near_duplicate_classes
from starmart.llm.pieces import encode_documents
from starmart.llm.search import search
from starmart.llm.token_files import read_token_files, write_token_files
from starmart.llm.toxicity import REJECTED_FROM, fit_toxicity, score_toxicity
from starmart.session import checkpoint_dir


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A fixed part of the documents, by the checksum of the id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/starmart-{purpose}/{uuid.uuid4().hex}"


def lattice_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of them is held out from training."""
    docs = _table(spark, source_dir, "documents")
    scores = score_documents(
        docs, tokenizer_file("piece_bpe_32k.model"), "crc32(cast(doc_id AS string)) % 7 <> 2", kind="lang")
    return scores.withColumn("held_out", _fold(7) == 2)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of two thirds of them."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    labels = _table(spark, source_dir, "labels").filter(_fold(3) != 1)
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select(
        "doc_id", (_fold(3) == 1).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= REJECTED_FROM).cast("int").alias("predicted"))


def language_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents look like text in one of the corpus's languages."""
    return judge_documents(_table(spark, source_dir, "documents"))


def token_file_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as compressed token files and list what the files hold."""
    path = new_folder(spark, "token-files")
    write_token_files(_table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return read_token_files(spark, path, with_ids=False)


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places of secrets in every document, scanned with a new ledger."""
    found = secrets.find_secrets(_table(spark, source_dir, "documents"), new_folder(spark, "secret-ledger"))
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) AS long)").alias(f"n_{kind}")
          for kind in ("assign", "access", "hex")],
        F.sha2(secrets.spans_text(base), 256).alias("base_sha256"),
        secrets.spans_text(F.col("spans")).alias("spans"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents closest to every twentieth document."""
    docs = _table(spark, source_dir, "documents")
    queries = docs.filter("doc_id % 20 = 0").select(F.col("doc_id").alias("query_id"), "text")
    return search(docs, queries)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    mixed = mix_sources(_table(spark, source_dir, "documents"))
    return mixed.select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicate_classes(_table(spark, source_dir, "documents"))


def piece_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's subword pieces and of the text they decode to."""
    return encode_documents(_table(spark, source_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), with_ids=False)


def licence_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices found in every document."""
    return find_licences(_table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = _table(spark, source_dir, "documents")
    model = fit_languages(docs.filter(_fold(4) != 2))
    return identify_languages(docs, model).withColumn("held_out", _fold(4) == 2).select(
        "doc_id", "held_out", "lang_pred", "score", "reliable")
