"""Predict the probability that a unit's support contract lapses."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, coalesce, col, lit, when, year

from fleetledger.functions.text import is_active, parse_date
from fleetledger.models.common import TEST_MODULUS, Scored, report_metrics
from fleetledger.operators.joins import join_on
from fleetledger.operators.rows import count_by, keep_first
from fleetledger.sources.catalog import RAW_SERIAL_KEY
from fleetledger.sources.tables import read_tables
from fleetledger.workspace import materialize, new_scratch_path

# Status, contract number and end date are excluded to avoid target leakage.
FEATURES = (
    "base_pid",
    "product_family",
    "product_type",
    "support_end_year",
    "maintenance_end_year",
    "service_level",
    "service_program",
)
HASHED_FEATURES = 2**14

# Precision of the Gaussian prior on each coefficient. Shrinks rare products towards the mean.
PRIOR_PRECISION = 10.0


def label_units(hardware: DataFrame, coverage: DataFrame) -> DataFrame:
    """Return hardware rows that ever had a contract, with features and the ``lapsed`` label.

    The train/test split is by customer, since a customer's units tend to lapse together.
    """
    serial_labels = keep_first(
        coverage, RAW_SERIAL_KEY, lapsed=~bool_or(is_active())
    ).select(*RAW_SERIAL_KEY, "service_level", "service_program", "lapsed")
    derived_cols = {
        "split": when(col("customer_id") % TEST_MODULUS == 0, "test").otherwise(
            "train"
        ),
        "support_end_year": year(parse_date("ldos_date")).cast("string"),
        "maintenance_end_year": year(parse_date("eosm_date")).cast("string"),
    }
    units = join_on(hardware, serial_labels, RAW_SERIAL_KEY, "inner").withColumns(
        derived_cols
    )
    return units.select("arrival_no", "customer_id", "split", "lapsed", *FEATURES)


def fit_lapse_model(units: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on deduplicated, count-weighted units; return None if empty."""
    labelled = units.withColumn("label", col("lapsed").cast("double"))
    examples = materialize(count_by(labelled, [*FEATURES, "label"], "weight"))
    total_weight = examples.agg(F.sum("weight")).first()[0]
    if not total_weight:
        return None
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=HASHED_FEATURES
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=PRIOR_PRECISION / total_weight,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(examples)


def predict_lapses(units: DataFrame, model_dir: str) -> DataFrame:
    """Add a ``lapse_probability`` column using the saved model."""
    probability = vector_to_array("probability")[1].alias("lapse_probability")
    model = PipelineModel.load(f"{model_dir}/model")
    return model.transform(units).select(*units.columns, probability)


def _evaluate_model(scored: DataFrame) -> DataFrame:
    """Compute test mean squared error for the model and a per-family lapse rate baseline."""
    scored = scored.withColumn("outcome", col("lapsed").cast("double"))
    train = scored.filter("split = 'train'")
    family_rates = train.groupBy("product_family").agg(
        avg("outcome").alias("family_rate")
    )
    return (
        join_on(scored.filter("split = 'test'"), family_rates, ["product_family"])
        .withColumn(
            "baseline", coalesce("family_rate", train.agg(avg("outcome")).scalar())
        )
        .selectExpr(
            "count(*) AS test_rows",
            "avg(pow(lapse_probability - outcome, 2)) AS test_error",
            "avg(pow(baseline - outcome, 2)) AS baseline_error",
        )
    )


def score_lapses(hardware: DataFrame, coverage: DataFrame, model_dir: str) -> Scored:
    """Train on 80% of customers, save the model, and score every unit that had a contract."""
    units = materialize(label_units(hardware, coverage))
    model = fit_lapse_model(units.filter("split = 'train'"))
    if model:
        model.save(f"{model_dir}/model")
        scored = materialize(predict_lapses(units, model_dir))
    else:
        scored = units.withColumn("lapse_probability", lit(None).cast("double"))
    return report_metrics(scored.drop(*FEATURES), _evaluate_model(scored), model_dir)


def coverage_lapse_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each unit's contract is to lapse, to target renewals."""
    tables = read_tables(spark, data_dir, "hardware", "coverage")
    return score_lapses(*tables, new_scratch_path(spark, "model")).rows
