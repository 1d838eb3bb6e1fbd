"""Click probabilities of ad impressions from a logistic regression over hashed features.

The model sees an impression's own columns only.  Impressions of a fifth of all sessions,
chosen by a checksum of the session, never train it, so that its quality can be measured.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import number, text
from adlens.operators.visits import is_click, is_impression

FEATURES = ("adspacetype", "client", "networkmannerid", "devicetype")
HASHED_FEATURES = 1 << 12
REGULARISATION = 0.001
#: Probabilities stay this far from 0 and 1.
MARGIN = 1e-6


def labelled_impressions(log: DataFrame) -> DataFrame:
    """Every impression with its features, whether its session has a click, and whether it is held out."""
    clicked = log.where(is_click()).select("sessionid").distinct().withColumn("clicked", F.lit(1))
    shown = log.where(is_impression()).select(
        text("sessionid").alias("sessionid"), text("uuid").alias("uuid"),
        *[number(c).cast("string").alias(c) for c in FEATURES],
    )
    return shown.join(clicked, "sessionid", "left").select(
        "sessionid", "uuid", F.coalesce("clicked", F.lit(0)).alias("clicked"),
        (F.crc32(F.col("sessionid").cast("binary")) % 5 == 0).alias("holdout"), *FEATURES,
    )


def train_click_model(impressions: DataFrame) -> PipelineModel | None:
    """A model of ``clicked``, trained on the impressions that are not held out; None if there are none.

    Impressions with the same features and outcome are one weighted row, so training works on
    a table whose size depends on the features and not on the log.
    """
    counts = impressions.where("not holdout").groupBy("clicked", *FEATURES).agg(F.count("*").cast("double").alias("weight"))
    if counts.isEmpty():
        return None
    hasher = FeatureHasher(inputCols=list(FEATURES), outputCol="features", numFeatures=HASHED_FEATURES)
    regression = LogisticRegression(labelCol="clicked", weightCol="weight", regParam=REGULARISATION, standardization=False)
    return Pipeline(stages=[hasher, regression]).fit(counts)


def score_impressions(model: PipelineModel | None, impressions: DataFrame) -> DataFrame:
    """The impressions with ``click_prob``; without a model, every one gets 0.5."""
    if model is None:
        return impressions.select("sessionid", "uuid", "clicked", "holdout", F.lit(0.5).alias("click_prob"))
    likely = vector_to_array("probability")[1]
    return model.transform(impressions).select(
        "sessionid", "uuid", "clicked", "holdout",
        F.least(F.greatest(likely, F.lit(MARGIN)), F.lit(1 - MARGIN)).alias("click_prob"),
    )
