"""Turn raw documents into token ids: quality filtering, deduplication, decontamination, PII masking, tokenization.

Run it with ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``. The corpus folder holds the Parquet
tables ``documents``, ``labels`` and ``benchmark``.

Each stage takes ``(spark, docs, sf_dir)``, and all but the last preserve the input columns. Every stage accepts
an empty table, nulls in any column, duplicate rows and extra columns, and processes texts of any length without
truncation. See the underlying operators for how each case is handled.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termhouse.llm import byte_bpe
from termhouse.llm.decontamination import decontaminate
from termhouse.llm.jaccard_join import drop_near_duplicates
from termhouse.llm.personal_data import mask_personal_data
from termhouse.llm.quality import filter_by_quality
from termhouse.llm.queries import load_byte_tokenizer, quality_model, read_table
from termhouse.session import build_session
from termhouse.sources.scratch import Scratch, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the heuristics or the model trained on ``labels``, including null and empty texts."""
    return filter_by_quality(docs, quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents without words are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null texts stay null."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as little-endian 32-bit token ids, with SHA-256 digests of the ids and decoded text."""
    return byte_bpe.encode(docs, load_byte_tokenizer(), round_trip=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", mask_personal),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result in the shared scratch folder."""
    docs, (*cleaning_stages, (_, final_stage)) = (
        read_table(spark, sf_dir, "documents"),
        STAGES,
    )
    with Scratch(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.materialize(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    corpus, output = sys.argv[1:]
    run(build_session(), corpus).write.parquet(output)
