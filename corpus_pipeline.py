"""From raw documents to packed training sequences.

Each stage reads what the one before it wrote, so a lost executor costs at most
one stage. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwise.llm.decontamination import drop_contaminated
from martwise.llm.packing import packed
from martwise.llm.pieces import tokenizer_file
from martwise.llm.quality import drop_poor_documents
from martwise.llm.secret_scan import redact_secrets
from martwise.llm.simhash import drop_near_duplicates
from martwise.llm.storage import stored
from martwise.session import scratch_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, fitted on the labelled ones, rejects."""
    return drop_poor_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"),
                               spark.read.parquet(f"{sf_dir}/documents.parquet"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the smallest doc_id of each near-duplicate group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask passwords, keys and tokens in the texts; every document stays."""
    return redact_secrets(docs, scratch_dir(spark, "secrets"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences; one row per piece."""
    return packed(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return stored(STAGES[-1][1](spark, docs, sf_dir), STAGES[-1][0])
