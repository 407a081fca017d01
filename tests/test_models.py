"""The propensity model on made-up searches with a planted signal, and the
anomaly flags on a made-up metric series with one planted spike."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from sift.operators.daily import METRIC_COLUMNS
from sift.plans.models import click_propensity, daily_propensity_summary, metric_anomalies
from sift.schemas import DAILY_METRICS
from tests import rows as R


def test_propensity_learns_a_planted_signal(spark):
    rnd = random.Random(1)
    srows, crows = [], []
    for i in range(1200):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i % 20)
        product = rnd.choice(["clicky", "quiet"])
        srows.append((f"s{i}", f"v{i}", "u", f"{day.isoformat()} 10:00:00", product, "X"))
        if (product == "clicky") == (rnd.random() < 0.9):
            crows.append((f"c{i}", f"s{i}", f"v{i}", 1, "P"))
    s, c = R.searches(spark, srows), R.clicks(spark, crows)
    from sift.plans import builds

    scored = click_propensity(s, builds.clicked_searches(s, c))
    held = scored.where(~F.col("in_training"))
    assert held.count() > 0 and scored.count() == 1200
    accuracy = held.select(F.avg(((F.col("click_probability") > 0.5) == F.col("clicked")).cast("double"))).first()[0]
    assert accuracy > 0.8
    summary = daily_propensity_summary(scored).collect()
    assert sum(r["searches"] for r in summary) == 1200


def test_anomaly_flags_the_planted_spike(spark):
    rows = []
    for d in range(56):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=d)
        weekly = 5.0 if day.weekday() >= 5 else 0.0
        value = 30.0 + weekly + (d % 3) * 0.1 + (40.0 if d == 40 else 0.0)
        rows.append((day, value))
    base = spark.createDataFrame(rows, "date date, v double")
    metrics = base.select(
        "date",
        *[F.lit(1).cast("bigint").alias(c) for c in METRIC_COLUMNS[1:5]],
        *[F.col("v").cast("decimal(18,6)").alias(c) for c in METRIC_COLUMNS[5:]],
    ).select(*DAILY_METRICS.fieldNames())
    flagged = metric_anomalies(metrics).where("is_anomaly").select("date").distinct().collect()
    assert [r["date"] for r in flagged] == [dt.date(2024, 1, 1) + dt.timedelta(days=40)]
