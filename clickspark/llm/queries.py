"""Ready-to-run text jobs: each takes ``(spark, data_dir)`` and reads whole tables.

They call the operators of this package with production parameters and derive
compact columns (hashes, counts) from the operators' own results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.llm import (
    decontamination,
    lexical_search,
    licences,
    line_dedup,
    mixing,
    neighbours,
    quality,
    secret_scan,
    simhash,
    toxicity,
)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest document id it is linked to within 3 bits."""
    found = simhash.near_duplicates(load(spark, data_dir, "documents"))
    return found.select(F.col("row_doc").alias("doc_id"), F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words to take from each document so that sources meet their weights."""
    return mixing.mix(load(spark, data_dir, "documents")).select(
        F.col("row_doc").alias("doc_id"), "size", "source_size", "target", "taken", "source")


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how many of their words, and from which items."""
    found = decontamination.find_contamination(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    return found.select(F.col("row_doc").alias("doc_id"), "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, their places, and how many look live or copied."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def having(name, value):
        return F.size(F.filter("spans", lambda s: s[name] == value)).cast("long")
    found = secret_scan.find_secrets(load(spark, data_dir, "documents"))
    by_pattern = F.filter("spans", lambda s: s["kind"] != secret_scan.NEEDS_COUNT)
    return found.select(F.col("row_doc").alias("doc_id"), having("kind", "assign").alias("n_assign"), having("kind", "access").alias("n_access"),
                        having("kind", "hex").alias("n_hex"), F.sha2(listed(by_pattern), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), having("status", "live").alias("n_live"), having("status", "copied").alias("n_copied"))


def _held_out(doc_id: Column) -> Column:
    """A third of the ids, whose labels no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def learnable_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "labels").where(~_held_out(F.col("doc_id")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned from two thirds of the labels."""
    docs = load(spark, data_dir, "documents")
    model = toxicity.fit(docs, learnable_labels(spark, data_dir))
    scored = model.scored(docs).select("row.doc_id", _held_out(F.col("row.doc_id")).alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of each document under a model of trusted texts, and whether its language's threshold keeps it."""
    trusted = learnable_labels(spark, data_dir).where("quality = 1")
    return quality.judge(load(spark, data_dir, "documents"), trusted).select(
        F.col("row_doc").alias("doc_id"), "lang", "perplexity", "threshold", "keep")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one."""
    vectors = load(spark, data_dir, "embeddings")
    return neighbours.search(neighbours.build_index(vectors, 11), vectors.where("vec_id % 100 = 0"), 10)


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence families that each document's notices name."""
    return licences.find_licences(load(spark, data_dir, "documents")).select(
        F.col("row_doc").alias("doc_id"), "licences", "notices", "unknown")


def common_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document before and after those go that many documents share, with a hash of what stays."""
    return line_dedup.mark_common_lines(load(spark, data_dir, "documents")).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by the words they share."""
    return lexical_search.search(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"), 50)
