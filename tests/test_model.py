"""Labels, splits, scoring rules and the drop model on made-up daily tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from farelane.operators import model
from farelane.operators.features import FEATURE_COLUMNS, daily_ml_features
from farelane.plans import jobs
from tests.builders import silver

FEATURE_SCHEMA = (
    "TRIP_DATE date, DAILY_REVENUE_USD double, TRIP_COUNT bigint, DAY_OF_WEEK int, IS_WEEKEND int, "
    "REV_LAG_1 double, REV_LAG_7 double, DELTA_1 double, DELTA_PCT_1 double, ROLLING_MEAN_7 double, "
    "ROLLING_STD_7 double, REVENUE_DROP_10P int, BELOW_ROLLING_MEAN int, HIGH_VOLATILITY int"
)


def planted_days(spark, n: int, seed: int = 7):
    """Made-up daily features where tomorrow's drop is announced by ROLLING_STD_7."""
    rng = random.Random(seed)
    start = dt.date(2025, 1, 6)
    rows, revenue = [], []
    stds = [rng.choice([5.0, 50.0]) for _ in range(n)]
    for i in range(n):
        mean = 1000.0
        # A high deviation today is followed by a low day tomorrow.
        rev = 800.0 if i > 0 and stds[i - 1] == 50.0 else 1000.0 + rng.uniform(-20, 20)
        revenue.append(rev)
    for i in range(n):
        d = start + dt.timedelta(days=i)
        dow = (d.isoweekday() % 7) + 1
        rows.append((d, revenue[i], 100 + i, dow, int(dow in (1, 7)), 1000.0, 1000.0, 0.0, 0.0, 1000.0,
                     stds[i], 0, 0, int(stds[i] > 10)))
    return spark.createDataFrame(rows, FEATURE_SCHEMA)


def test_label_uses_next_observed_day(spark):
    days = planted_days(spark, 10)
    labelled = model.revenue_drop_label(days).orderBy("TRIP_DATE").collect()
    assert len(labelled) == 9
    revenue = [r.DAILY_REVENUE_USD for r in days.orderBy("TRIP_DATE").collect()]
    assert [r.TARGET for r in labelled] == [int(revenue[i + 1] < 900.0) for i in range(9)]
    assert labelled[0].asDict().keys() >= set(FEATURE_COLUMNS)


def test_alert_threshold(spark):
    scored = spark.createDataFrame(
        [(dt.date(2025, 1, d), [1 - p, p], 0.0, 0) for d, p in ((1, 0.29), (2, 0.30), (3, 0.31))],
        "TRIP_DATE date, probability array<double>, prediction double, TARGET int",
    )
    got = [r.prediction_calibrated for r in model.drop_probability(scored).orderBy("TRIP_DATE").collect()]
    assert got == [0, 1, 1]


def _scored(spark, pairs):
    return spark.createDataFrame(
        [(dt.date(2025, 1, 1) + dt.timedelta(days=i), [1 - s, s], y) for i, (s, y) in enumerate(pairs)],
        "TRIP_DATE date, probability array<double>, TARGET int",
    )


def test_auc_example_and_single_class(spark):
    assert model.model_auc(_scored(spark, [(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)])).first().AUC == 0.75
    assert model.model_auc(_scored(spark, [(0.1, 0), (0.4, 0)])).first().AUC is None


def test_auc_matches_mllib_with_ties(spark):
    rng = random.Random(3)
    pairs = [(round(rng.random(), 1), rng.randint(0, 1)) for _ in range(200)]
    ours = model.model_auc(_scored(spark, pairs)).first().AUC
    frame = spark.createDataFrame(
        [(Vectors.dense([1 - s, s]), float(y)) for s, y in pairs], ["rawPrediction", "label"]
    )
    theirs = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(frame)
    assert ours == pytest.approx(theirs, abs=1e-12)


def test_splits(spark):
    labelled = model.revenue_drop_label(planted_days(spark, 100)).checkpoint()
    train, test = model.chronological_split(labelled)
    assert train.count() == 79 and test.count() == 20
    assert train.agg(F.max("TRIP_DATE")).first()[0] < test.agg(F.min("TRIP_DATE")).first()[0]
    split = model.split_labels(*model.train_test_split(labelled))
    assert split.count() == split.select("TRIP_DATE").distinct().count() == 99
    n_test = split.where("SPLIT = 'test'").count()
    assert abs(n_test - 0.2 * 99) <= 3 * (0.16 * 99) ** 0.5
    again = model.split_labels(*model.train_test_split(labelled))
    assert split.exceptAll(again).count() == 0


def test_class_weights(spark):
    labelled = model.revenue_drop_label(planted_days(spark, 20))
    weights = {r.TARGET: r.class_weight for r in model.class_weights(labelled).collect()}
    assert weights == {0: 1.0, 1: 5.0}


def test_model_learns_a_planted_signal(spark):
    labelled = model.revenue_drop_label(planted_days(spark, 160)).checkpoint()
    train, test = model.chronological_split(labelled)
    scored = model.revenue_drop_model(train, test)
    assert model.model_auc(scored).first().AUC >= 0.95
    probs = scored.select(F.col("probability")[0] + F.col("probability")[1]).collect()
    assert all(abs(r[0] - 1.0) < 1e-9 for r in probs)


def test_walk_forward_never_sees_its_own_days(spark):
    labelled = model.revenue_drop_label(planted_days(spark, 42)).checkpoint()
    out = model.walk_forward_backtest(labelled, min_history=28).collect()
    assert out, "weeks after four weeks of history must be scored"
    dates = [r.TRIP_DATE for r in out]
    assert len(dates) == len(set(dates))
    for r in out:
        assert r.FOLD_WEEK == r.TRIP_DATE - dt.timedelta(days=r.TRIP_DATE.weekday())
        history = labelled.where(F.col("TRIP_DATE") < F.lit(r.FOLD_WEEK)).count()
        assert history >= 28
        assert r.prediction_calibrated == int(r.P_DROP >= 0.30)


def test_backtest_gives_the_probabilities_of_the_drop_model(spark):
    """Every week's scores equal those of an MLlib fit on the days before it, in a fixed number of jobs."""
    rng = random.Random(5)
    days = planted_days(spark, 120).toPandas()
    for name in ("REV_LAG_1", "REV_LAG_7", "DELTA_1", "DELTA_PCT_1", "ROLLING_MEAN_7", "ROLLING_STD_7"):
        days[name] = [rng.choice([0.0, rng.gauss(0, 9), rng.gauss(0, 9)]) for _ in range(len(days))]  # made up for the test
    days["TARGET"] = [int(rng.random() < 0.3) for _ in range(len(days))]
    labelled = spark.createDataFrame(days, f"{FEATURE_SCHEMA}, TARGET int").coalesce(1).checkpoint()
    spark.sparkContext.setJobGroup("backtest", "count the jobs")
    out = model.walk_forward_backtest(labelled).collect()
    spark.sparkContext.setJobGroup("others", "")
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("backtest")) < 20
    weeks = sorted({r.FOLD_WEEK for r in out})
    assert len(weeks) == 14 and len(out) == 120 - 28
    for week in (weeks[0], weeks[-1]):
        fitted = model.fit_drop_model(labelled.where(F.col("TRIP_DATE") < F.lit(week)))
        expected = {r.TRIP_DATE: r.probability[1] for r in model.score_days(fitted, labelled).collect()}
        for r in out:
            if r.FOLD_WEEK == week:
                assert r.P_DROP == pytest.approx(expected[r.TRIP_DATE], abs=1e-9)


def test_days_with_nan_amounts_keep_their_label_and_can_be_scored(spark):
    """One trip with a NaN total spoils the features of several days, but none of them is left out."""
    days = []
    for i in range(40):
        at = dt.datetime(2025, 1, 6, 8) + dt.timedelta(days=i)
        totals = [20.0 + (i * 7 % 5) * 6] * 3 + [float("nan")] * (i in (20, 37))
        days += [{"METER_ENGAGED_AT": at, "minutes": 10, "TOTAL_CHARGE_AMOUNT_USD": total} for total in totals]
    table = daily_ml_features(silver(spark, days)).checkpoint()
    assert table.where("isnan(ROLLING_MEAN_7)").count() > 8
    labelled = model.revenue_drop_label(table)
    assert labelled.count() == table.count() - 1 == model.feature_vectors(labelled).count()
    forecast = model.next_day_drop_forecast(table).collect()
    assert len(forecast) == 1 and 0 <= forecast[0].P_DROP <= 1


def test_model_job_reports_the_earliest_test_days(spark, scratch):
    days = planted_days(spark, 220)
    jobs.write_mart(days, f"{scratch}/features", "parquet")
    run = jobs.ml_job(spark, f"{scratch}/features")
    scored = {r.TRIP_DATE: r for r in run.scored.collect()}
    report = run.report.collect()
    assert len(scored) > 30 and [r.TRIP_DATE for r in report] == sorted(scored)[:30]
    for r in report:
        assert r.P_DROP == scored[r.TRIP_DATE].probability[1] and r.TARGET == scored[r.TRIP_DATE].TARGET
        assert r.prediction_calibrated == int(r.P_DROP >= 0.30)
    assert run.auc.first().AUC > 0.9
