"""Learned measures for the search-model report.

Both run on Spark: the click-propensity model is a Spark ML pipeline
trained and applied on executors; the anomaly model is a set of windowed
aggregates over the daily metrics table (one row per day and metric).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sift.functions.columns import utc_date, utc_hour
from sift.operators.daily import METRIC_COLUMNS

CATEGORIES = ["c_product", "browser", "devicecategory", "hour"]
QUERY_FEATURES = 1 << 12
# Days at the end of the data kept out of training, to score unseen days.
HELD_OUT_DAYS = 7


def search_features(searches: DataFrame, sc: DataFrame) -> DataFrame:
    """One row per search id with a time: the first row's product, browser,
    device, UTC hour and query text, and whether the search got a click."""
    first = (
        searches.where(F.col("datetime").isNotNull())
        .groupBy("id")
        .agg(F.min(F.struct("datetime", "c_product", "browser", "devicecategory", "queryexpression")).alias("_r"))
        .select("id", "_r.*")
    )
    clicked = sc.select(F.col("id").alias("_cid")).distinct().withColumn("clicked", F.lit(True))
    rows = first.join(clicked, first["id"] == clicked["_cid"], "left")

    def category(c: str):
        # Feature names may not be empty: empty text and NULL get labels.
        return F.when(F.col(c).isNull(), F.lit("(none)")).when(F.col(c) == "", F.lit("(empty)")).otherwise(F.col(c)).alias(c)

    return rows.select(
        utc_date(F.col("datetime")).alias("date"),
        "id",
        category("c_product"),
        category("browser"),
        category("devicecategory"),
        utc_hour(F.col("datetime")).cast("string").alias("hour"),
        F.lower(F.coalesce("queryexpression", F.lit(""))).alias("query"),
        F.coalesce("clicked", F.lit(False)).alias("clicked"),
    )


def propensity_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORIES]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORIES], outputCols=[f"{c}_oh" for c in CATEGORIES], handleInvalid="keep"
    )
    tokens = RegexTokenizer(inputCol="query", outputCol="tokens", pattern=r"\W+", minTokenLength=1)
    tf = HashingTF(inputCol="tokens", outputCol="query_tf", numFeatures=QUERY_FEATURES)
    assemble = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORIES] + ["query_tf"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, tokens, tf, assemble, lr])


def click_propensity(
    searches: DataFrame, sc: DataFrame, train_before: dt.date | None = None
) -> DataFrame:
    """Fit the propensity model on searches before ``train_before`` (by
    default all but the last few days) and score every search.

    Output: date, id, click_probability, clicked, in_training.
    """
    rows = search_features(searches, sc).withColumn("label", F.col("clicked").cast("double"))
    if train_before is None:
        first, last = rows.agg(F.min("date"), F.max("date")).first()
        held_out = min(HELD_OUT_DAYS, ((last - first).days + 1) // 3) if last else 0
        train_before = last - dt.timedelta(days=held_out - 1) if held_out else None
    train = rows.where(F.col("date") < F.lit(train_before)) if train_before else rows
    model = propensity_pipeline().fit(train)
    scored = model.transform(rows)
    return scored.select(
        "date",
        "id",
        vector_to_array("probability")[1].alias("click_probability"),
        "clicked",
        (F.col("date") < F.lit(train_before)).alias("in_training") if train_before else F.lit(True).alias("in_training"),
    )


def daily_propensity_summary(scored: DataFrame) -> DataFrame:
    """Per day: searches, clicked searches and the expected number of
    clicked searches under the model."""
    return scored.groupBy("date", "in_training").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if("clicked").alias("clicked_searches"),
        F.sum("click_probability").alias("expected_clicked_searches"),
    )


ANOMALY_Z = 3.0


def metric_anomalies(metrics: DataFrame, z_limit: float = ANOMALY_Z) -> DataFrame:
    """Flag days whose metric is far from its usual level for that weekday.

    Per metric, the expected value of a day is the metric's mean over the
    other days plus the weekday's offset (the mean over the other days of
    the same weekday minus that overall mean). The spread is the standard
    deviation of the other days' residuals of the metric; a day is anomalous when its
    residual is at least ``z_limit`` spreads away.
    """
    names = [c for c in METRIC_COLUMNS if c != "date"]
    long = metrics.select(
        "date",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in names])
        ).alias("_m"),
    ).select("date", "_m.metric", "_m.value").where(F.col("value").isNotNull())
    long = long.withColumn("weekday", F.dayofweek("date"))
    per_metric = Window.partitionBy("metric")
    per_weekday = Window.partitionBy("metric", "weekday")
    v = F.col("value")
    n_all = F.count(v).over(per_metric)
    s_all = F.sum(v).over(per_metric)
    n_wd = F.count(v).over(per_weekday)
    s_wd = F.sum(v).over(per_weekday)
    level = F.when(n_all > 1, (s_all - v) / (n_all - 1))
    weekday = F.when(n_wd > 1, (s_wd - v) / (n_wd - 1))
    scored = long.withColumn("_level", level).withColumn(
        "expected", F.coalesce(F.col("_level") + (weekday - F.col("_level")), F.col("_level"))
    )
    scored = scored.withColumn("residual", v - F.col("expected"))
    # A day's own residual does not widen the spread it is measured by.
    r = F.col("residual")
    others = F.count(r).over(per_metric) - 1
    mean = F.when(others > 0, (F.sum(r).over(per_metric) - r) / others)
    square = F.when(others > 0, (F.sum(r * r).over(per_metric) - r * r) / others)
    scored = scored.withColumn("_spread", F.sqrt(F.greatest(square - mean * mean, F.lit(0.0))))
    z = F.when(F.col("_spread") > 0, F.col("residual") / F.col("_spread"))
    return scored.select(
        "date",
        "metric",
        "value",
        "expected",
        z.alias("z_score"),
        F.coalesce(F.abs(z) >= F.lit(z_limit), F.lit(False)).alias("is_anomaly"),
    )
