"""Telling bot accounts from human editors by activity alone.

Per eligible user (a name other than '' and at least min_events valid events)
the job builds activity features (volume, pace and regularity of events, the
mix of change types, breadth over pages and language wikis, namespaces and
revert fields), never the bot flag or the name.  The label is whether most of
the user's events carry the bot flag.  About 30% of users are held out by a
hash of the name, which is independent of the label; a gradient-boosted tree
model is trained on the rest, stored, and scored on every user.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.functions.instants import MICROS_PER_SECOND
from wikipulse.sources import storage

FEATURES = [
    "log_events", "span_hours", "events_per_hour", "gap_mean", "active_hour_ratio", "hour_spread",
    "share_edit", "share_new", "share_log", "share_categorize", "share_external", "share_untyped",
    "page_ratio", "languages", "share_namespaced", "share_revert_field", "share_reverts",
    "title_length", "max_page_share",
]


def user_features(events: DataFrame, min_events: int = 20) -> DataFrame:
    """One row per eligible user: features, label and held-out flag."""
    # Every feature is a plain aggregate per user (no per-user sorted window),
    # so a user sending a large share of all events is combined map-side.
    ev = events.where(F.col("user_name") != "").select(
        "user_name", "event_time", "change_type", "page_title", "lang", "is_bot", "is_revert",
        (F.unix_micros("event_time") / F.lit(float(MICROS_PER_SECOND))).alias("_t")).checkpoint()
    per_page = ev.groupBy("user_name", "page_title").agg(F.count(F.lit(1)).alias("_pn")).groupBy("user_name").agg(
        F.max("_pn").alias("_max_pn"), F.count("page_title").alias("_pages"))
    t = F.col("change_type")
    agg = ev.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("n"),
        (F.max("_t") - F.min("_t")).alias("_span"),
        F.approx_count_distinct(F.floor(F.col("_t") / 3600.0)).alias("_active_hours"),
        F.stddev(F.hour("event_time")).alias("hour_spread"),
        *[F.avg((t == v).cast("double")).alias(f"share_{name}") for name, v in
          [("edit", "edit"), ("new", "new"), ("log", "log"), ("categorize", "categorize"),
           ("external", "external"), ("untyped", "")]],
        F.count_distinct("lang").alias("languages"),
        F.avg(F.col("page_title").contains(":").cast("double")).alias("share_namespaced"),
        F.avg(F.col("is_revert").isNotNull().cast("double")).alias("share_revert_field"),
        F.avg(F.coalesce(F.col("is_revert"), F.lit(False)).cast("double")).alias("share_reverts"),
        F.avg(F.length("page_title")).alias("title_length"),
        F.avg(F.col("is_bot").cast("double")).alias("_bot_share"),
    ).where(F.col("n") >= min_events)
    feats = agg.join(per_page, "user_name").select(
        "user_name",
        F.log1p("n").alias("log_events"),
        (F.col("_span") / 3600.0).alias("span_hours"),
        (F.col("n") / (F.col("_span") / 3600.0 + 1.0)).alias("events_per_hour"),
        (F.col("_span") / (F.col("n") - 1)).alias("gap_mean"),
        (F.col("_active_hours") / (F.col("_span") / 3600.0 + 1.0)).alias("active_hour_ratio"),
        "hour_spread", "share_edit", "share_new", "share_log", "share_categorize", "share_external",
        "share_untyped",
        (F.col("_pages") / F.col("n")).alias("page_ratio"),
        F.col("languages").cast("double").alias("languages"),
        "share_namespaced", "share_revert_field", "share_reverts", "title_length",
        (F.col("_max_pn") / F.col("n")).alias("max_page_share"),
        (F.col("_bot_share") > 0.5).cast("double").alias("label"),
        (F.pmod(F.xxhash64("user_name"), F.lit(10)) < 3).alias("held_out"),
    )
    return feats.na.fill(0.0, subset=FEATURES)


def train_and_score(features: DataFrame, model_folder: str | None = None, seed: int = 7):
    """Train on users not held out, store the model and metrics, score every user.

    Returns (scores, held_out_auc); auc is None when held-out users lack a class.
    """
    spark = features.sparkSession
    model_folder = model_folder or storage.new_folder(spark, "bot-classifier")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=seed)
    model = Pipeline(stages=[assembler, gbt]).fit(features.where(~F.col("held_out")))
    model.write().overwrite().save(f"{model_folder}/model")
    scored = PipelineModel.load(f"{model_folder}/model").transform(features)
    scored = scored.withColumn("p_bot", vector_to_array("probability")[1])
    held = scored.where(F.col("held_out"))
    classes = held.select(F.count_distinct("label")).first()[0]
    auc = None
    if classes == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="p_bot", labelCol="label",
                                            metricName="areaUnderROC").evaluate(held)
    storage.create_text(spark, f"{model_folder}/metrics.json", json.dumps({"held_out_auc": auc}))
    return scored.select("user_name", "held_out", "p_bot"), auc
