"""From raw documents to packed training sequences.

Every stage reads what the one before it wrote.  All but the last return the
columns of the ``documents`` table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm.line_dedup import remove_repeated_passages
from airshed.llm.mixing import mix_documents
from airshed.llm.near_duplicates import drop_near_duplicates
from airshed.llm.packing import pack_documents
from airshed.llm.quality_rules import keep_good
from airshed.llm.workspace import Workspace


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the quality rules accept."""
    return keep_good(docs)


def passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut repeated passages; documents of which nothing else is left go."""
    cut = remove_repeated_passages(docs).where(~F.col("emptied")).select(*(F.col(f"`{c}`") for c in docs.columns))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return drop_near_duplicates(docs)


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of the smaller languages until their tokens meet the target shares."""
    return mix_documents(docs, docs.withColumn("domain", F.col("lang")))


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences; the vocabulary lies in ``$TOKENIZER_DIR``."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", quality),
    ("line dedup", passages),
    ("near duplicates", copies),
    ("mixing", mixture),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = work.store(stage(spark, docs, data_dir))
    return docs
