"""Text quality by the perplexity of a Kneser-Ney model trained on trusted texts."""

from __future__ import annotations

import math

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickspark.llm import kneser_ney
from clickspark.llm.tables import broadcast_if_small, stored, text_hash

#: Share of trusted texts, by language, that the threshold must let through.
TRUSTED_SHARE = 0.98
#: One trusted text in so many sets the thresholds instead of training the model.
THRESHOLD_SHARE = 4


def perplexity(model: Broadcast, text: Column) -> Column:
    """Perplexity per character of the text's words; null for a text without words."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        sizes = []

        def parts(text: str | None) -> list[str]:
            found = (text or "").split()
            sizes.append(sum(map(len, found)) + len(found))
            return found
        totals = [own.sum() + gains.sum() for own, gains in model.value.judge(map(parts, texts), False)]
        return pd.Series([math.exp(-total / size) if size else None for total, size in zip(totals, sizes, strict=True)], dtype="float64")
    return scored(text)


def judge(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Perplexity of every text and whether it reads like the trusted ones of its language.

    ``trusted`` lists ids (column ``id_col``) of good documents. Returns one row per
    input row: ``row_doc``, ``row_text`` (hash of the text), ``lang``, ``perplexity``,
    ``threshold`` and ``keep``. The threshold is a quantile of the perplexities of
    trusted texts in the same language, or in any where a language has none. Texts
    without words are not kept; without trusted texts all others are.
    """
    spark = docs.sparkSession
    good = stored(trusted.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("trusted")).distinct(), "trusted")
    texts = docs.select(F.col(id_col).alias("row_doc"), F.col(text_col).alias("text"))
    known = texts.join(broadcast_if_small(good, 5_000_000), F.col("row_doc") == F.col("trusted"))
    sets_threshold = F.pmod(F.xxhash64(F.lit("threshold"), "trusted"), F.lit(THRESHOLD_SHARE)) == 0
    model = kneser_ney.fit(known.where(~sets_threshold).withColumn("class", F.lit(0)), str.split, 1)
    rows = docs.select(F.col(id_col).alias("row_doc"), text_hash(F.col(text_col)).alias("row_text"), F.col(lang_col).alias("lang"),
                       F.col(text_col).alias("text"))
    score = perplexity(spark.sparkContext.broadcast(model), F.col("text")) if model else F.when(F.trim("text") != "", 1.0)
    scored = rows.select("row_doc", "row_text", "lang", score.alias("perplexity"))
    scored = stored(scored, "perplexities")
    judged = scored.join(broadcast_if_small(good.where(sets_threshold), 5_000_000), F.col("row_doc") == F.col("trusted"))
    quantile = F.percentile_approx("perplexity", TRUSTED_SHARE, 10_000)
    overall = judged.agg(quantile).first()[0]
    limits = stored(judged.groupBy(F.col("lang").alias("limit_lang")).agg(quantile.alias("limit")), "thresholds")
    threshold = F.coalesce("limit", F.lit(overall).cast("double"), F.lit(float("inf")))
    return (scored.join(broadcast_if_small(limits), F.col("lang").eqNullSafe(F.col("limit_lang")), "left")
            .select("row_doc", "row_text", "lang", "perplexity", threshold.alias("threshold"),
                    F.coalesce(F.col("perplexity") <= threshold, F.lit(False)).alias("keep")))
