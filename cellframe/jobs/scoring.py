"""Score each account's default risk and load the scores for lookup by key."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructType

from cellframe.jobs.warehouse import RUN_AT, read_table
from cellframe.jobs.workspace import Workspace
from cellframe.model import DEFAULT_FAMILY, WritePath
from cellframe.operators.rows import to_typed_rows
from cellframe.scratch import materialize

HOLDOUT_MODULUS = 5
SCORE_SCHEMA = StructType().add("held_out", BooleanType()).add("score", DoubleType())

# Amounts and durations are log-scaled. Nulls are imputed as 0, with a missing-value indicator where it matters.
_FEATURES = (
    "unpaid_share",
    "late_share",
    "signum(days_late) * log1p(abs(days_late))",
    "log1p(invoices)",
    "invoices IS NULL",
    "days_late IS NULL",
    "signum(balance) * log1p(abs(balance))",
    "least(greatest(balance / greatest(abs(mean_amount), 1), -10), 10) * signum(abs(balance))",
    "balance IS NULL",
    "NOT active",
    f"log1p(abs(datediff(DATE '{RUN_AT.date()}', opened_on)))",
    "opened_on IS NULL",
    "log1p(abs(DOUBLE(line_count)))",
)


def default_score_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a default risk model on 80% of the accounts, then upsert a score for every account.

    The remaining 20% are flagged as the holdout set, so the scores can be evaluated on labels not used in training.
    """
    workspace = Workspace(spark)
    accounts = read_table(spark, data_dir, "accounts")
    invoices = read_table(spark, data_dir, "invoices")
    with materialize(build_account_features(accounts, invoices)) as features:
        fit_default_model(features.rows).save(workspace.folder("model"))
        # Reload the model: a freshly fitted one serializes its training summary, and thus the session, into every task.
        model = LogisticRegressionModel.load(workspace.folder("model"))
        target = workspace.load(
            score_accounts(model, features.rows),
            key="account_id",
            path=WritePath.UPSERT,
        )
    scores = to_typed_rows(target.versions(), DEFAULT_FAMILY, SCORE_SCHEMA)
    return scores.selectExpr("BIGINT(rowkey) AS account_id", *SCORE_SCHEMA.names)


def build_account_features(accounts: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return each account's ``held_out`` flag, ``defaulted`` label and ``inputs`` array of account/invoice features."""
    days_late = "datediff(DATE(paid_at), due_on)"
    payment_stats = (
        invoices.distinct()
        .groupBy("account_id")
        .agg(
            F.expr("count(*) AS invoices"),
            F.expr("avg(INT(paid_at IS NULL)) AS unpaid_share"),
            F.expr(f"avg(INT({days_late} > 5)) AS late_share"),
            F.expr(f"avg({days_late}) AS days_late"),
            F.expr("avg(DOUBLE(amount)) AS mean_amount"),
        )
    )
    features_sql = ", ".join(f"coalesce(DOUBLE({feature}), 0)" for feature in _FEATURES)
    return accounts.join(payment_stats, "account_id", "left").selectExpr(
        "account_id",
        f"account_id % {HOLDOUT_MODULUS} = 0 AS held_out",
        "defaulted",
        f"array({features_sql}) AS inputs",
    )


def fit_default_model(features: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on the labelled accounts outside the holdout set.

    One all-zero pseudo-observation per class acts as a prior, so fitting succeeds even with few or no labels.
    """
    labelled = features.filter("NOT held_out AND defaulted IN (0, 1)").selectExpr(
        "DOUBLE(defaulted) AS label", "inputs"
    )
    prior = features.sparkSession.range(2, numPartitions=1).selectExpr(
        "DOUBLE(id) AS label", f"array_repeat(0D, {len(_FEATURES)}) AS inputs"
    )
    training = labelled.unionByName(prior).withColumn(
        "features", array_to_vector(F.col("inputs"))
    )
    return LogisticRegression(regParam=0.002, tol=1e-4, maxIter=50).fit(training)


def score_accounts(model: LogisticRegressionModel, features: DataFrame) -> DataFrame:
    predictions = model.transform(
        features.withColumn("features", array_to_vector(F.col("inputs")))
    )
    return predictions.select(
        "account_id",
        "held_out",
        vector_to_array(F.col("probability"))[1].alias("score"),
    )
