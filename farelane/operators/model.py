"""Next-day revenue-drop model on the daily feature table.

The model sees one row per observed day, so the work that grows with the
trip table is the daily aggregation before it; the feature table handed to
these functions is small and should be materialized (written or
checkpointed) by the caller before a model is fitted, so that the many
passes of boosting never recompute it from trips.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.operators.boosting import drop_probabilities

# Model inputs, in vector order.
FEATURES = [
    "TRIP_COUNT",
    "IS_WEEKEND",
    "REV_LAG_1",
    "REV_LAG_7",
    "DELTA_1",
    "DELTA_PCT_1",
    "ROLLING_MEAN_7",
    "ROLLING_STD_7",
    "BELOW_ROLLING_MEAN",
    "REVENUE_DROP_10P",
    "HIGH_VOLATILITY",
]

DROP_BELOW_MEAN = 0.9  # tomorrow below 90% of the trailing mean is a drop
POSITIVE_WEIGHT = 5.0
ALERT_THRESHOLD = 0.30
GBT_ITERATIONS = 60
GBT_DEPTH = 5
SEED = 42
FITS_PER_CORE = 4  # partitions of a backtest's weeks for each core


def revenue_drop_label(features: DataFrame) -> DataFrame:
    """Append TARGET: 1 if the next observed day's revenue < 0.9 x ROLLING_MEAN_7.

    The next row is the next observed date. Rows with any NULL (in practice
    the last day, whose tomorrow is unknown) are dropped. The window runs
    over the daily table in one task: one row per day.
    """
    w = Window.orderBy("TRIP_DATE")
    nxt = F.lead("DAILY_REVENUE_USD").over(w)
    target = (nxt < F.lit(DROP_BELOW_MEAN) * F.col("ROLLING_MEAN_7")).cast("int")
    labelled = features.withColumn("TARGET", target)
    return labelled.where(reduce(and_, [F.col(c).isNotNull() for c in labelled.columns]))


def assembler() -> VectorAssembler:
    """The eleven features, in order, as one vector column ``features``."""
    return VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")


def without_nan(days: DataFrame) -> DataFrame:
    """Days whose NaN features are 0, as the trees accept none.

    A single trip without a valid amount makes a day's revenue NaN, and the
    features of the eight days after it.
    """
    doubles = [c for c, kind in days.dtypes if c in FEATURES and kind == "double"]
    return days.withColumns({c: F.when(F.isnan(c), F.lit(0.0)).otherwise(F.col(c)) for c in doubles})


def feature_vectors(labelled: DataFrame) -> DataFrame:
    """TRIP_DATE, TARGET and the ``features`` vector of each labelled day."""
    return assembler().transform(labelled).select("TRIP_DATE", "TARGET", "features")


def train_test_split(labelled: DataFrame, train_share: float = 0.8, seed: int = SEED):
    """Random split of days, about ``train_share`` for training; returns (train, test).

    The assignment is random per row with a fixed seed; it can change when
    the same days are laid out in other partitions.
    """
    train, test = labelled.randomSplit([train_share, 1.0 - train_share], seed)
    return train, test


def split_labels(train: DataFrame, test: DataFrame) -> DataFrame:
    """TRIP_DATE and SPLIT ('train' or 'test') of every day of a split."""
    return train.select("TRIP_DATE", F.lit("train").alias("SPLIT")).unionByName(
        test.select("TRIP_DATE", F.lit("test").alias("SPLIT"))
    )


def chronological_split(labelled: DataFrame, train_share: float = 0.8):
    """Earliest floor(share x n) days for training, the rest for testing.

    Returns (train, test); every test date is later than every training date.
    """
    n = labelled.select(F.count(F.lit(1))).scalar()
    ranked = labelled.withColumn("_rn", F.row_number().over(Window.orderBy("TRIP_DATE")))
    cut = F.floor(n * F.lit(train_share))
    train = ranked.where(F.col("_rn") <= cut).drop("_rn")
    test = ranked.where(F.col("_rn") > cut).drop("_rn")
    return train, test


def class_weights(df: DataFrame, positive_weight: float = POSITIVE_WEIGHT) -> DataFrame:
    """Append class_weight: ``positive_weight`` for TARGET 1, else 1.0."""
    weight = F.when(F.col("TARGET") == 1, F.lit(positive_weight)).otherwise(F.lit(1.0))
    return df.withColumn("class_weight", weight)


def drop_classifier(seed: int = SEED) -> Pipeline:
    """Assembler plus a weighted gradient-boosted tree classifier (60 trees, depth 5)."""
    gbt = GBTClassifier(
        featuresCol="features",
        labelCol="TARGET",
        weightCol="class_weight",
        maxIter=GBT_ITERATIONS,
        maxDepth=GBT_DEPTH,
        seed=seed,
    )
    return Pipeline(stages=[assembler(), gbt])


def fit_drop_model(train: DataFrame, seed: int = SEED) -> PipelineModel:
    """Fit the weighted classifier on labelled training days."""
    weighted = class_weights(without_nan(train)).withColumn("TARGET", F.col("TARGET").cast("double"))
    return drop_classifier(seed).fit(weighted.coalesce(1))


def score_days(model: PipelineModel, days: DataFrame) -> DataFrame:
    """TRIP_DATE, TARGET (when present), probability as array<double>, prediction."""
    scored = model.transform(without_nan(days))
    cols = ["TRIP_DATE"] + (["TARGET"] if "TARGET" in days.columns else [])
    return scored.select(
        *cols, vector_to_array("probability").alias("probability"), "prediction"
    )


def revenue_drop_model(train: DataFrame, test: DataFrame, seed: int = SEED) -> DataFrame:
    """Fit on the training days and score the test days; without training days none is scored."""
    if train.isEmpty():
        columns = ["TRIP_DATE"] + (["TARGET"] if "TARGET" in test.columns else [])
        nothing = [F.lit(None).cast("array<double>").alias("probability"), F.lit(None).cast("double").alias("prediction")]
        return test.select(*columns, *nothing).limit(0)
    return score_days(fit_drop_model(train, seed), test)


def model_auc(scored: DataFrame) -> DataFrame:
    """One row: AUC of the class-1 probability against TARGET; NULL with one class.

    Computed as the Mann-Whitney statistic with mid-ranks for tied scores,
    which equals the trapezoidal area under the ROC curve where tied scores
    form one step.
    """
    s = scored.select(F.col("probability")[1].alias("_s"), F.col("TARGET").alias("_y"))
    by_score = s.groupBy("_s").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.when(F.col("_y") == 1, 1).otherwise(0)).alias("_pos")
    )
    w = Window.orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = by_score.withColumn("_below", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # Mid-rank of a tie group: rows below it plus the mean of 1.._n.
    mid = F.col("_below") + (F.col("_n") + 1) / 2.0
    totals = ranked.agg(
        F.sum(F.col("_pos") * mid).alias("_rank_sum"),
        F.sum("_pos").alias("_p"),
        (F.sum("_n") - F.sum("_pos")).alias("_q"),
    )
    p, q = F.col("_p"), F.col("_q")
    auc = F.try_divide(F.col("_rank_sum") - p * (p + 1) / 2.0, F.when((p > 0) & (q > 0), p * q))
    return totals.select(auc.cast("double").alias("AUC"))


def drop_probability(scored: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """P_DROP (probability of class 1) and prediction_calibrated (P_DROP >= threshold)."""
    p = F.col("probability")[1]
    return scored.select(
        "TRIP_DATE",
        p.alias("P_DROP"),
        "prediction",
        (p >= F.lit(threshold)).cast("int").alias("prediction_calibrated"),
        "TARGET",
    )


def prediction_report(probabilities: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` earliest scored days, by date."""
    return probabilities.orderBy("TRIP_DATE").limit(n)


def next_day_drop_forecast(features: DataFrame, seed: int = SEED) -> DataFrame:
    """Score the latest day, whose tomorrow is unknown, with a model trained on all labelled days.

    Without a labelled day there is nothing to learn from and no forecast.
    """
    labelled = revenue_drop_label(features)
    if labelled.isEmpty():
        return features.select(
            "TRIP_DATE",
            F.lit(None).cast("double").alias("P_DROP"),
            F.lit(None).cast("int").alias("prediction_calibrated"),
        ).limit(0)
    latest = features.orderBy(F.col("TRIP_DATE").desc()).limit(1)
    model = fit_drop_model(labelled, seed)
    p = vector_to_array(F.col("probability"))[1]
    return model.transform(without_nan(latest)).select(
        "TRIP_DATE",
        p.alias("P_DROP"),
        (p >= F.lit(ALERT_THRESHOLD)).cast("int").alias("prediction_calibrated"),
    )


def walk_forward_backtest(labelled: DataFrame, min_history: int = 28) -> DataFrame:
    """Score each Monday-start week with a model trained only on earlier days.

    A week is scored when it has labelled days and at least ``min_history``
    earlier labelled days holding both classes. Each such week is brought
    together with the days before it, one row per day, and fitted and scored in
    one task; the weeks run side by side. The models are those of
    :func:`fit_drop_model`.
    Returns FOLD_WEEK, TRIP_DATE, P_DROP, prediction_calibrated and TARGET.
    """
    days = class_weights(without_nan(labelled)).select(
        F.to_date(F.date_trunc("week", "TRIP_DATE")).alias("_week"),
        "TRIP_DATE",
        "TARGET",
        "class_weight",
        F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"),
    )
    w = Window.orderBy("_week").rowsBetween(Window.unboundedPreceding, -1)
    folds = (
        days.groupBy("_week")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("TARGET").alias("_pos"))
        .withColumns({"_before": F.sum("_n").over(w), "_pos_before": F.sum("_pos").over(w)})
        .where(
            (F.col("_before") >= min_history)
            & (F.col("_pos_before") > 0)
            & (F.col("_pos_before") < F.col("_before"))
        )
        .select(F.col("_week").alias("FOLD_WEEK"))
    )

    def score_week(fold: pd.DataFrame) -> pd.DataFrame:
        fold = fold.sort_values("TRIP_DATE")
        own = fold["_week"] == fold["FOLD_WEEK"]
        known, asked = fold[~own], fold[own]
        p = drop_probabilities(
            np.stack(known["features"]),
            known["TARGET"].to_numpy(float),
            known["class_weight"].to_numpy(),
            np.stack(asked["features"]),
            GBT_ITERATIONS,
            GBT_DEPTH,
        )
        return asked[["FOLD_WEEK", "TRIP_DATE", "TARGET"]].assign(P_DROP=p)

    # A set number of partitions, as these few rows would otherwise be joined into one task.
    tasks = FITS_PER_CORE * labelled.sparkSession.sparkContext.defaultParallelism
    histories = days.join(F.broadcast(folds), F.col("_week") <= F.col("FOLD_WEEK")).repartition(tasks, "FOLD_WEEK")
    scored = histories.groupBy("FOLD_WEEK").applyInPandas(
        score_week, "FOLD_WEEK date, TRIP_DATE date, TARGET int, P_DROP double"
    )
    alert = (F.col("P_DROP") >= F.lit(ALERT_THRESHOLD)).cast("int").alias("prediction_calibrated")
    return scored.select("FOLD_WEEK", "TRIP_DATE", "P_DROP", alert, "TARGET")
