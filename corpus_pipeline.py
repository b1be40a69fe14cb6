"""From raw documents to a training mix, one stage after the other.

Every stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps;
``run`` writes each stage's result to the shared folder and reads it back for the
next. ``data_dir`` holds ``documents``, ``labels`` and ``benchmark`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickspark.llm import decontamination, mixing, secret_scan, simhash, toxicity
from clickspark.llm.queries import learnable_labels, load
from clickspark.llm.tables import stored


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the class-conditional language models take for toxic."""
    return toxicity.drop_toxic(docs, learnable_labels(spark, data_dir))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    return decontamination.drop_contaminated(docs, load(spark, data_dir, "benchmark"))


def without_live_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Overwrite credentials that look live; no document goes."""
    return secret_scan.mask_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of the mix, with the number of words to take from each."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("secrets", without_live_secrets),
    ("source mix", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
