"""A fraud scoring model trained on analyst verdicts, to catch what the fixed rule misses.

The features are bucketed into bands: payment amount, time of day, and the account's prior
activity. The model is a logistic regression. Its objective has a unique optimum, so the result
does not depend on how the rows are partitioned.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.money import is_finite, to_cents
from tidemark.functions.times import utc_hour
from tidemark.operators.ordering import scan
from tidemark.operators.rows import split_by
from tidemark.operators.scans import Preceding, RunningMax, RunningSum
from tidemark.plans.fraud.audits import find_alerts
from tidemark.plans.fraud.labels import build_payment_labels
from tidemark.sinks.folders import Output
from tidemark.sources.tables import FRAUD_REVIEWS, PAYMENTS
from tidemark.storage import (
    Materializer,
    materialize,
    create_scratch_folder,
    temporary_tables,
)

SCORES = Output("scores", "record_id bigint, score double")
QUALITY = Output("quality", "frauds bigint, genuine bigint, auc double")

TRAINING_CUTOFF = datetime(2024, 1, 11, tzinfo=UTC)

# Band upper bounds for amounts, gaps in seconds, and ratios to the account's mean amount.
AMOUNT_BANDS = (0, 1, 2, 5, 100, 250, 500, 1000)
WAIT_BANDS = (2, 20, 60, 150, 600, 3600, 86400)
RATIO_BANDS = (0.05, 0.5, 2, 5, 10, 20)
HISTORY_BANDS = (5, 20, 100, 1000)

FEATURE_SLOTS = 4096
REGULARIZATION = 0.001
MAX_ITERATIONS = 20


def with_history(payments: DataFrame) -> DataFrame:
    """Add point-in-time account history to each payment, with no leakage from later payments."""
    amount = F.col("amount")
    cleaned = payments.select(
        "record_id",
        "account_id",
        "arrival",
        F.unix_seconds("arrival").alias("second"),
        F.when(is_finite(amount), amount).alias("amount"),
    )
    return scan(
        cleaned,
        ["account_id"],
        PAYMENTS.arrival_order,
        previous=Preceding(F.struct("second", "amount")),
        last_tiny=RunningMax(
            F.expr("if(amount BETWEEN 0 AND 2, second, NULL)"), inclusive=False
        ),
        last_big=RunningMax(F.expr("if(amount > 200, second, NULL)"), inclusive=False),
        earlier=RunningSum(F.lit(1), inclusive=False),
        earlier_cents=RunningSum(F.abs(to_cents(amount)), inclusive=False),
    )


def with_features(history: DataFrame) -> DataFrame:
    """Add a ``features`` vector of hashed, one-hot encoded bands to ``with_history`` rows."""
    amount_band = _band_index("amount", AMOUNT_BANDS)
    recent_amount_band = _band_index(
        "if(second - previous.second < 600, previous.amount, NULL)", AMOUNT_BANDS
    )
    account_bands = {
        "pair_band": amount_band * 100 + recent_amount_band,
        "wait_band": _band_index("second - previous.second", WAIT_BANDS),
        "since_tiny_band": _band_index("second - last_tiny", WAIT_BANDS),
        "since_big_band": _band_index("second - last_big", WAIT_BANDS),
        "ratio_band": _band_index(
            "try_divide(100 * amount * earlier, earlier_cents)", RATIO_BANDS
        ),
        "history_band": _band_index("earlier", HISTORY_BANDS),
    }
    has_account = F.isnotnull("account_id")
    bands = {
        "amount_band": amount_band,
        "hour_band": utc_hour(F.col("arrival")),
        **{name: F.when(has_account, band) for name, band in account_bands.items()},
    }
    band_columns = list(bands)
    hasher = FeatureHasher(
        numFeatures=FEATURE_SLOTS,
        inputCols=band_columns,
        categoricalCols=band_columns,
        outputCol="features",
    )
    return hasher.transform(history.withColumns(bands)).drop(*band_columns)


def train_model(training_data: DataFrame, model_path: str) -> None:
    """Fit the model on ``with_history`` rows that have an ``is_fraud`` label, and save it."""
    estimator = LogisticRegression(
        family="binomial",
        regParam=REGULARIZATION,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    labelled = with_features(training_data).withColumn(
        "label", F.col("is_fraud").cast("double")
    )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    estimator.fit(labelled.withMetadata("label", label_metadata)).save(model_path)


def score_payments(history: DataFrame, model_path: str) -> DataFrame:
    """Predict the fraud probability of each ``with_history`` row using the saved model."""
    predictions = LogisticRegressionModel.load(model_path).transform(
        with_features(history)
    )
    return predictions.select(
        "record_id", vector_to_array("probability")[1].alias("score")
    )


def compute_auc(
    scores: DataFrame, labels: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Return one row with the class counts and the ROC AUC, counting tied scores as half."""
    counts_by_score = materializer(
        scores.join(labels, "record_id")
        .groupBy("score")
        .agg(
            F.expr("count_if(is_fraud) AS frauds"),
            F.expr("count_if(NOT is_fraud) AS genuine"),
        )
    )
    cumulative_counts = scan(
        counts_by_score, [], ["score"], at_or_below=RunningSum(F.col("genuine"))
    )
    return cumulative_counts.selectExpr(
        "coalesce(sum(frauds), 0) AS frauds",
        "coalesce(sum(genuine), 0) AS genuine",
        """try_divide(
            sum(frauds * (at_or_below - genuine / 2)), double(sum(frauds)) * sum(genuine)
        ) AS auc""",
    )


def run_fraud_scoring(
    spark: SparkSession, payments: str, reviews: str, output: str, cutoff: datetime
) -> None:
    """Train a fraud model on the payments before ``cutoff``, and score all later ones.

    Writes the model, ``SCORES`` and ``QUALITY`` under ``output``, which must be a new directory.
    Without labelled training data, no model is saved and every score is 0.5.
    """
    labels = build_payment_labels(FRAUD_REVIEWS.read(spark, reviews))
    with temporary_tables(spark) as materializer:
        history = materializer(with_history(PAYMENTS.read(spark, payments)))
        before_cutoff, holdout = split_by(history, F.col("arrival") < F.lit(cutoff))
        training_data = materializer(before_cutoff.join(labels, "record_id"))
        if training_data.isEmpty():
            scores = holdout.withColumn("score", F.lit(0.5))
        else:
            train_model(training_data, f"{output}/model")
            scores = score_payments(holdout, f"{output}/model")
        SCORES.conform(scores).write.parquet(SCORES.path(output))
        compute_auc(SCORES.read(spark, output), labels, materializer).write.parquet(
            QUALITY.path(output)
        )


def fraud_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fraud score from 0 to 1 for each payment at or after ``TRAINING_CUTOFF``."""
    output = create_scratch_folder(spark, "fraud-scores")
    payments_path = PAYMENTS.path(data_dir)
    reviews_path = FRAUD_REVIEWS.path(data_dir)
    run_fraud_scoring(spark, payments_path, reviews_path, output, TRAINING_CUTOFF)
    return SCORES.read(spark, output)


def fraud_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments and verdicts per 0.1-wide score band, to help choose an alert threshold.

    ``missed_by_rule`` counts the frauds on which the small-then-large rule raised no alert.
    """
    scores = fraud_score_model(spark, data_dir)
    alerts = find_alerts(PAYMENTS.load(spark, data_dir)).selectExpr(
        "record_id", "true AS alerted"
    )
    return (
        scores.join(
            build_payment_labels(FRAUD_REVIEWS.load(spark, data_dir)),
            "record_id",
            "left",
        )
        .join(alerts, "record_id", "left")
        .groupBy(F.expr("least(int(score * 10), 9) / 10 AS score_from"))
        .agg(
            F.count("*").alias("n"),
            F.expr("count_if(is_fraud) AS frauds"),
            F.expr("count_if(NOT is_fraud) AS genuine"),
            F.expr("count_if(is_fraud AND alerted IS NULL) AS missed_by_rule"),
        )
    )


def _band_index(value_expr: str, upper_bounds: Sequence[float]) -> Column:
    """Return the band index of the SQL expression ``value_expr``, or -1 if it is null."""
    bounds_sql = ", ".join(f"{bound}D" for bound in upper_bounds)
    return F.expr(
        f"if(({value_expr}) IS NULL, -1, size(filter(array({bounds_sql}), e -> e <= {value_expr})))"
    )
