"""Predict which inspections will find a capacity breach."""

import uuid
from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import as_date_key, month_label
from rollcall.operators.groups import union_by_name
from rollcall.operators.joins import lookup_join
from rollcall.parallel import run_concurrently
from rollcall.plans.audit.inspections import dated_inspections
from rollcall.plans.audit.reconciliation import claims_and_enrollment
from rollcall.plans.cleaning import clean_operators, with_operator_id
from rollcall.plans.licenses import license_history, join_effective_terms
from rollcall.registry import job
from rollcall.sources.landing import Landing
from rollcall.storage.scratch import materialize
from rollcall.storage.warehouse import Warehouse

_CUMULATIVE_WINDOW = "OVER (PARTITION BY operator_id ORDER BY date_key)"

# Each feature is in [0, 2], defaults to 0 when missing, and uses no data from after the inspection month.
_FEATURES = {
    "claimed_use": "claimed_use",
    "claimed_over": "int(claimed_use > 1)",
    "enrolled_over": "int(enrolled_use > 1)",
    "share_over_so_far": f"avg(int(claimed_use > 1)) {_CUMULATIVE_WINDOW}",
    "registered_use": "least(greatest(baseline, 0), 2)",
}


def _capacity_utilization_sql(child_count_col: str) -> str:
    ratio_sql = (
        f"try_divide({child_count_col}, coalesce(capacity_in_force, licensed_capacity))"
    )
    return f"CASE WHEN {ratio_sql} < 0 THEN 0 WHEN {ratio_sql} > 2 THEN 2 ELSE {ratio_sql} END"


def build_inspection_examples(landing: Landing) -> DataFrame:
    """Return the label, features and baseline score for each dated inspection of a registered operator.

    The baseline is the number of children claimed that month divided by the registered capacity.
    """
    inspections_df = dated_inspections(landing.inspections)
    counts_df = claims_and_enrollment(landing).select(
        "facility_id", "month", "claimed_children", "enrolled_count"
    )
    monthly_df = (
        union_by_name(
            [
                with_operator_id(counts_df, landing.facilities),
                inspections_df.select("operator_id", month_label().alias("month")),
            ]
        )
        .groupBy("operator_id", "month")
        .agg(
            F.expr("sum(claimed_children) AS claimed"),
            F.expr("sum(enrolled_count) AS enrolled"),
        )
        .withColumn("date_key", as_date_key("month"))
        .join(
            clean_operators(landing.operators).select(
                "operator_id", "licensed_capacity"
            ),
            "operator_id",
        )
    )
    features_df = (
        join_effective_terms(monthly_df, license_history(landing), "left")
        .selectExpr(
            "operator_id",
            "date_key",
            "coalesce(try_divide(claimed, licensed_capacity), 0) AS baseline",
            f"{_capacity_utilization_sql('claimed')} AS claimed_use",
            f"{_capacity_utilization_sql('enrolled')} AS enrolled_use",
        )
        .selectExpr(
            "operator_id",
            "date_key",
            "baseline",
            *(
                f"double(coalesce({expr}, 0)) AS {name}"
                for name, expr in _FEATURES.items()
            ),
        )
    )
    return lookup_join(
        inspections_df, features_df, ["operator_id", "date_key"]
    ).withColumnRenamed("capacity_finding", "label")


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "features": array_to_vector(F.array(*_FEATURES)),
            "outcome": F.expr("double(label)"),
        }
    )


def _fit_risk_model(train_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression with non-negative coefficients, which keeps it plausible on small samples.

    One all-zero example per class acts as a prior, so a model can be fit even without positive examples.
    """
    zero_feature_exprs = (f"0D AS {name}" for name in _FEATURES)
    prior_df = train_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 AS label", *zero_feature_exprs
    )
    regression = LogisticRegression(
        labelCol="outcome",
        regParam=0.01,
        standardization=False,
        tol=1e-5,
        lowerBoundsOnCoefficients=Matrices.dense(
            1, len(_FEATURES), [0] * len(_FEATURES)
        ),
    )
    return regression.fit(_with_feature_vector(union_by_name([train_df, prior_df])))


def _area_under_roc(scored: DataFrame, score: str) -> float:
    return BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol="outcome", numBins=0
    ).evaluate(scored)


@job
def capacity_finding_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    score_from: date = date(2025, 10, 1),
) -> DataFrame:
    """Train a model on past inspections to predict capacity findings from claim and enrollment patterns.

    Inspections before ``score_from`` form the training set, and the rest get a ``risk`` score. The model
    is saved under ``out_dir`` and reloaded for scoring. ``risk_model_quality`` reports its ROC AUC
    on the scored inspections, alongside that of the capacity utilization baseline.
    """
    warehouse = Warehouse(spark, out_dir)
    examples_df = materialize(build_inspection_examples(Landing(spark, data_dir)))
    model_path = warehouse.folder / f"models/capacity_finding_risk-{uuid.uuid4().hex}"
    _fit_risk_model(examples_df.filter(F.col("day") < score_from)).save(model_path)

    scored_df = (
        LogisticRegressionModel.load(model_path).transform(
            _with_feature_vector(examples_df.filter(F.col("day") >= score_from))
        )
        # Round off floating-point noise caused by the order in which tasks sum the gradient.
        .withColumn("risk", F.round(vector_to_array("probability")[1], 7))
    )
    auc_scores = run_concurrently(
        spark,
        *(partial(_area_under_roc, scored_df, score) for score in ("risk", "baseline")),
    )
    metrics_df = spark.createDataFrame(
        [(model_path, *auc_scores)],
        "model string, model_auc double, baseline_auc double",
    )
    return warehouse.publish(
        inspection_risk=scored_df.select(
            "inspection_id", "operator_id", "label", "risk"
        ),
        risk_model_quality=metrics_df,
    )
