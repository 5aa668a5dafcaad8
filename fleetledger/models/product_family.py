"""Impute missing product families from the codes and descriptions of labelled units.

The classifier is naive Bayes. Counts are stored as tables and scoring uses joins, so it scales to
any number of families and tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    lit,
    log,
    log1p,
    regexp_extract_all,
    sort_array,
    when,
)

from fleetledger.models.common import TEST_MODULUS, Scored, report_metrics
from fleetledger.operators.joins import fan_out_join, join_on
from fleetledger.operators.rows import count_by
from fleetledger.sources.tables import read_table
from fleetledger.workspace import materialize, new_scratch_path, stage

INPUTS = (
    "product_id",
    "base_pid",
    "product_description",
    "item_description",
    "product_type",
)
_BASE_PID_PREFIX = "base_pid="

# Smoothing is minimal so that a code never seen with a family nearly rules that family out.
SMOOTHING = 0.001


def _tokens() -> Column:
    """Return the distinct input words, the full base product code, and a token common to all rows."""
    words = regexp_extract_all(concat_ws(" ", *INPUTS), lit(r"[\p{L}\p{N}]+"), 0)
    pid_token = concat_ws("", lit(_BASE_PID_PREFIX), "base_pid")
    return array_union(words, array(pid_token, lit("")))


def fit_family_model(labelled: DataFrame, model_dir: str) -> None:
    """Save row counts per token and family, and each family's log prior and smoothing term.

    Duplicates are collapsed into weighted rows, so fitting scales with the catalogue, not the fleet.
    """
    examples = count_by(labelled, [*INPUTS, "product_family"], "weight")
    counts = (
        examples.withColumn("token", explode(_tokens()))
        .groupBy("token", col("product_family").alias("family"))
        .agg(F.sum("weight").alias("row_count"))
    )
    counts.write.parquet(f"{model_dir}/model/counts")

    counts = labelled.sparkSession.read.parquet(f"{model_dir}/model/counts")
    vocabulary_size = counts.select("token").distinct().count()
    counts.groupBy("family").agg(
        log(F.max("row_count")).alias("log_prior"),
        (-log(F.sum("row_count") / SMOOTHING + vocabulary_size)).alias("log_unseen"),
    ).write.parquet(f"{model_dir}/model/families")


def _add_known_tokens(products: DataFrame, counts: DataFrame) -> DataFrame:
    """Add in-vocabulary ``tokens``, and ``clues``: the base PID and most discriminative token."""
    token_stats = counts.groupBy("token").agg(
        expr(
            "struct(count(*) AS families, -sum(row_count) AS rarity, token) AS vagueness"
        )
    )
    pid_token = F.max(when(col("token").startswith(_BASE_PID_PREFIX), col("token")))
    blocking_keys = array_distinct(
        array_compact(array(pid_token, F.min("vagueness")["token"]))
    )
    return (
        join_on(
            products.withColumn("token", explode(_tokens())),
            token_stats,
            ["token"],
            "inner",
        )
        .groupBy(*INPUTS)
        .agg(
            sort_array(collect_list("token")).alias("tokens"),
            blocking_keys.alias("clues"),
        )
    )


def _classify(products: DataFrame, counts: DataFrame, families: DataFrame) -> DataFrame:
    """Predict a family per distinct ``tokens`` list, scoring only those that match its ``clues``."""
    blocking_keys = products.select(
        "tokens", explode("clues").alias("token")
    ).distinct()
    candidates = fan_out_join(
        blocking_keys, counts.select("token", "family"), ["token"], "inner"
    )
    candidate_pairs = candidates.select("tokens", "family").distinct()
    candidate_pairs = candidate_pairs.withColumn("token", explode("tokens"))
    log_gains = (
        join_on(candidate_pairs, counts, ["token", "family"], "inner")
        .groupBy("tokens", "family")
        .agg(F.sum(log1p(col("row_count") / SMOOTHING)).alias("log_gain"))
    )
    score = expr("round(log_prior + size(tokens) * log_unseen + log_gain, 9) AS score")
    scores = materialize(
        join_on(log_gains, families, ["family"]).select("tokens", "family", score)
    )
    best_scores = scores.groupBy("tokens").agg(
        expr("max(struct(score, family)) AS best")
    )
    return (
        join_on(scores, best_scores, ["tokens"])
        .groupBy("tokens", col("best.family").alias("predicted_family"))
        .agg(expr("1 / sum(exp(score - best.score)) AS confidence"))
    )


def predict_families(hardware: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_family`` and ``confidence`` using the saved model.

    Each distinct input is scored once. Both columns are null only if the training set was empty.
    """
    counts, families = (
        hardware.sparkSession.read.parquet(f"{model_dir}/model/{table}")
        for table in ("counts", "families")
    )
    products = stage(_add_known_tokens(hardware.select(*INPUTS).distinct(), counts))
    predicted = join_on(products, _classify(products, counts, families), ["tokens"])
    return join_on(
        hardware, stage(predicted.drop("tokens", "clues")), INPUTS, nulls_match=True
    )


def impute_families(hardware: DataFrame, model_dir: str) -> Scored:
    """Train on 80% of labelled rows, save the model, and predict every row's family."""
    split = (
        when(coalesce("product_family", lit("")) == "", "unlabeled")
        .when(col("arrival_no") % TEST_MODULUS == 0, "test")
        .otherwise("train")
    )
    units = hardware.withColumn("split", split)
    fit_family_model(units.filter("split = 'train'"), model_dir)
    units = predict_families(units, model_dir)
    predictions = materialize(
        units.select(
            "arrival_no", "split", "product_family", "predicted_family", "confidence"
        )
    )
    metrics = predictions.filter("split = 'test'").selectExpr(
        "count(*) AS test_rows",
        "avg(int(predicted_family = product_family)) AS test_accuracy",
    )
    return report_metrics(predictions, metrics, model_dir)


def product_family_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a product family for every unit, to fill missing values in the reports."""
    hardware = read_table(spark, data_dir, "hardware")
    return impute_families(hardware, new_scratch_path(spark, "model")).rows
