"""Toxicity of texts from two class-conditional Kneser-Ney models.

One model learns from toxic, one from ordinary labelled texts; both back off to the
same shorter sequences, so that expressions too rare to judge weigh little. A word's
evidence is the difference of its two log-likelihoods, by its spelling and by the word
before it. A text's evidence, normalised
by its length, is turned into a probability by a logistic regression on labelled texts
that the models have not seen.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickspark.llm import kneser_ney
from clickspark.llm.tables import broadcast_if_small, packed, stored

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
#: Evidence of a word, in nats, that ordinary words reach by chance.
CHANCE = 3.0
#: One labelled text in so many calibrates instead of training the models.
CALIBRATION_SHARE = 4


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


@dataclass
class ToxicityModel:
    """Models, and weights that turn evidence into a probability. Without both classes the score is ``constant``."""
    models: Broadcast | None
    weights: tuple[float, ...] = ()
    constant: float = 0.0

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic (0 to 1). Null and wordless texts get that of no evidence."""
        return F.lit(self.constant) if self.models is None else self._probability(features(self.models)(text))

    def scored(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Every row of ``docs`` as a struct ``row``, with its ``score``."""
        return packed(docs, id_col, text_col).select("row", self.score(F.col(f"row.`{text_col}`")).alias("score"))

    def _probability(self, evidence: Column) -> Column:
        logit = F.lit(self.constant)
        for i, weight in enumerate(self.weights):
            logit = logit + F.lit(weight) * evidence[i]
        return 1 / (1 + F.exp(-logit))


def features(models: Broadcast):
    """Evidence of a text: of all words above chance by the root of their number, of the average word, and of the strongest.

    The same three follow for what each word owes to the one before it.
    """
    @F.pandas_udf("array<double>")
    def evidence(texts: pd.Series) -> pd.Series:
        def summary(each: np.ndarray) -> list[float]:
            if not len(each):
                return [0.0, 0.0, 0.0]
            above = np.maximum(each - CHANCE, 0).sum()
            return [float(np.log1p(above / len(each) ** 0.5)), float(np.clip(each, -CHANCE, CHANCE).mean()),
                    float(np.log1p(max(each.max(), 0.0)))]
        judged = models.value.judge((words(t or "") for t in texts), True)
        return pd.Series([summary(own) + summary(gains) for own, gains in judged])
    return evidence


def with_evidence(docs: DataFrame, models: Broadcast, id_col: str, text_col: str) -> DataFrame:
    """Every row of ``docs`` as a struct ``row``, with the ``evidence`` of :func:`features`."""
    return packed(docs, id_col, text_col).select("row", features(models)(F.col(f"row.`{text_col}`")).alias("evidence"))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from every document that has a label in ``labels`` (same id column; 1 is toxic, 0 is not).

    An id labelled twice counts as toxic if either label says so; other labels and null ids are ignored.
    """
    marks = stored(labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
                   .groupBy(F.col(id_col).alias("labelled")).agg(F.max(label_col).cast("int").alias("class")), "labels")
    known = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .join(broadcast_if_small(marks, 5_000_000), F.col("id") == F.col("labelled")))
    calibrates = F.pmod(F.xxhash64(F.lit("calibration"), "id"), F.lit(CALIBRATION_SHARE)) == 0
    share = marks.agg(F.avg("class")).first()[0] or 0.0
    model = kneser_ney.fit(known.where(~calibrates), words, 2) if 0 < share < 1 else None
    if model is None:
        return ToxicityModel(None, constant=float(share))
    models = docs.sparkSession.sparkContext.broadcast(replace(model, spelling=None))
    judged = stored(with_evidence(known.where(calibrates), models, "id", "text").select("row.class", "evidence"), "evidence")
    toxic, ordinary = judged.agg(F.count_if(F.col("class") == 1), F.count_if(F.col("class") == 0)).first()
    if not toxic or not ordinary:
        return ToxicityModel(None, constant=float(share))
    # Both classes weigh the same, so that a score of 0.5 means evidence for neither.
    weight = F.when(F.col("class") == 1, 0.5 / toxic).otherwise(0.5 / ordinary) * (toxic + ordinary)
    regression = LogisticRegression(featuresCol="vector", labelCol="class", weightCol="weight", regParam=0.0005, maxIter=50)
    fitted = regression.fit(judged.select("class", weight.alias("weight"), array_to_vector("evidence").alias("vector")))
    return ToxicityModel(models, tuple(map(float, fitted.coefficients)), float(fitted.intercept))


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove documents that score ``limit`` or more; all other rows and columns stay as they are."""
    return fit(docs, labels, id_col, text_col).scored(docs, id_col, text_col).where(F.col("score") < limit).select("row.*")
