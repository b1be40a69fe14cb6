"""How likely a session is to end in a purchase, told from its first event and what its user did before.

The model is learned from earlier sessions and saved, so that new sessions are scored
without learning again. Values are hashed to places in a fixed vector: unseen
countries or referrers need no care, and the model's size does not depend on the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickspark.functions import exact_type, utc_hour
from clickspark.plans.reports import now_literal

GUEST = 0
FIRST_EVENT = ["event_type", "device", "browser", "country", "channel", "section", "hour"]
HISTORY = ["known", "visits_before", "purchases_before"]


def session_starts(events: DataFrame) -> DataFrame:
    """Every session's first event, its user's earlier visits and purchases, and whether it ``purchased``.

    Only rows before the session's start count as history; on equal times the smallest
    event id is the first event. Guests have no history, since they share a user id.
    """
    first = F.min(F.struct("event_time", "event_id", "user_id", "event_type", "device", "browser", "country", "referrer", "url"))
    sessions = events.groupBy("session_id").agg(first.alias("first"), F.max(exact_type("purchase")).alias("purchased")).select(
        "session_id", "purchased", "first.*").select(
        "session_id", "purchased", "user_id", F.col("event_time").alias("start"), "event_type", "device", "browser", F.upper("country").alias("country"),
        F.substring_index("referrer", "?", 1).alias("channel"), F.substring_index(F.substring_index("url", "?", 1), "/", 3).alias("section"),
        utc_hour("event_time").cast("string").alias("hour"))
    member = F.col("user_id") != GUEST
    visits = sessions.where(member).select("user_id", F.col("start").alias("at"), F.struct(*sessions.columns).alias("session"), F.lit(0).alias("bought"))
    bought = (events.where(member & exact_type("purchase")).groupBy("user_id", F.col("event_time").alias("at")).agg(F.count("*").alias("bought"))
              .select("user_id", "at", F.lit(None).cast(visits.schema["session"].dataType).alias("session"), "bought"))
    before = Window.partitionBy("user_id").orderBy(F.unix_micros("at")).rangeBetween(Window.unboundedPreceding, -1)
    known = visits.union(bought).select(
        "session", F.count("session").over(before).alias("visits"), F.coalesce(F.sum("bought").over(before), F.lit(0)).alias("purchases"))
    known = known.where("session IS NOT NULL").select("session.*", F.lit(1.0).alias("known"), F.log1p("visits").alias("visits_before"),
                                                      F.log1p("purchases").alias("purchases_before"))
    return known.union(sessions.where(~member).select("*", *[F.lit(0.0).alias(c) for c in HISTORY]))


def learn_propensity(sessions: DataFrame, path: str) -> None:
    """Learn from ``sessions`` (of :func:`session_starts`, at least one) and save the model in the new folder ``path``."""
    stages = [FeatureHasher(inputCols=FIRST_EVENT + HISTORY, outputCol="features", numFeatures=4096),
              LogisticRegression(labelCol="label", regParam=0.01, maxIter=50)]
    labelled = sessions.withColumn("label", F.col("purchased").cast("double")).persist()
    try:
        Pipeline(stages=stages).fit(labelled).save(path)
    finally:
        labelled.unpersist()


def score_sessions(sessions: DataFrame, path: str) -> DataFrame:
    """``session_id``, ``score`` (probability of a purchase by the saved model) and ``purchased`` for each session."""
    scored = PipelineModel.load(path).transform(sessions)
    return scored.select("session_id", vector_to_array("probability")[1].alias("score"), "purchased")


def purchase_propensity(events: DataFrame, since: str, path: str) -> DataFrame:
    """Learn from the sessions that start before ``since``, save the model in ``path``, and score all others."""
    sessions, early = session_starts(events), F.col("start") < now_literal(since)
    learn_propensity(sessions.where(early), path)
    return score_sessions(sessions.where(~early), path)
