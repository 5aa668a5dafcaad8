"""Predict advisories for unscanned devices from scanned devices with similar software.

Software forms a hierarchy: root, type, release line, version. At each node, an advisory's score is
the fraction of training elements that have it, smoothed towards its score at the parent. Common
versions rely mostly on their own data, rare versions shrink towards their release line, and unseen
versions fall back to the suggestions of their nearest known ancestor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    inline,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from fleetledger.models.common import TEST_MODULUS, Scored, report_metrics
from fleetledger.operators.joins import join_on, flag_matches
from fleetledger.operators.ranking import top_k
from fleetledger.operators.rows import count_by, union_all
from fleetledger.plans.reports.lookups import build_element_lookup
from fleetledger.plans.security.findings import FINDING_KEY, distinct_findings
from fleetledger.sources.catalog import ADVISORY_ID, ELEMENT_KEY
from fleetledger.sources.tables import read_tables
from fleetledger.workspace import materialize, new_scratch_path

_SOFTWARE_PATH = (
    "array(sw_type, regexp_substr(sw_version, '[0-9]+([.][0-9]+)?'), sw_version)"
)
_DEPTH = 3
_ANCESTORS = (
    f"explode(transform(sequence(0, {_DEPTH}), depth -> slice(software, 1, depth)))"
)

# Smoothing pseudo-count: the parent's score carries the weight of this many elements.
PRIOR_ELEMENTS = 10


def _top_suggestions(scores: DataFrame, suggestions: int) -> DataFrame:
    return top_k(
        scores, ["node"], [desc("score"), ADVISORY_ID], suggestions, "suggestion_rank"
    )


def _roll_up_counts(counts: DataFrame, keys: list[str], count_col: str) -> DataFrame:
    """Roll up per-software counts to every level of the hierarchy."""
    exploded = counts.withColumn("node", expr(_ANCESTORS))
    return materialize(
        exploded.groupBy("node", *keys).agg(F.sum(count_col).alias(count_col))
    )


def fit_advisory_model(
    elements: DataFrame, findings: DataFrame, suggestions: int
) -> DataFrame:
    """Return the top ``suggestions`` advisories per ``node`` in the elements' software tree."""
    sizes = _roll_up_counts(
        count_by(elements, ["software"], "elements"), [], "elements"
    )
    observed = join_on(findings, elements, ELEMENT_KEY, "inner")
    hits = _roll_up_counts(
        count_by(observed, ["software", ADVISORY_ID], "hits"), [ADVISORY_ID], "hits"
    )

    scores = join_on(hits.filter("size(node) = 0"), sizes, ["node"]).selectExpr(
        "node", ADVISORY_ID, "hits / elements AS score"
    )
    level_scores = [scores]
    for depth in range(1, _DEPTH + 1):
        nodes = sizes.filter(size("node") == depth).withColumn(
            "parent", F.slice("node", 1, depth - 1)
        )
        # An advisory with no hits at a node can only reach its top k if it is in the parent's.
        parent_top_k = _top_suggestions(scores, suggestions).selectExpr(
            "node AS parent", ADVISORY_ID
        )
        inherited = join_on(nodes, parent_top_k, ["parent"], "inner").selectExpr(
            "node", ADVISORY_ID, "0 AS hits"
        )
        candidates = (
            union_all([hits.filter(size("node") == depth), inherited])
            .groupBy("node", ADVISORY_ID)
            .agg(F.sum("hits").alias("hits"))
        )
        priors = scores.toDF("parent", ADVISORY_ID, "prior")
        smoothed = f"(hits + {PRIOR_ELEMENTS} * prior) / (elements + {PRIOR_ELEMENTS}) AS score"
        candidates = join_on(
            join_on(candidates, nodes, ["node"]), priors, ["parent", ADVISORY_ID]
        )
        scores = materialize(candidates.selectExpr("node", ADVISORY_ID, smoothed))
        level_scores.append(scores)

    suggestion = struct("suggestion_rank", ADVISORY_ID, "score")
    ranked = _top_suggestions(union_all(level_scores), suggestions)
    return ranked.groupBy("node").agg(
        sort_array(collect_list(suggestion)).alias("suggestions")
    )


def suggest_advisories(elements: DataFrame, model_dir: str) -> DataFrame:
    """Return one row per element and suggested advisory, using the saved model."""
    model = elements.sparkSession.read.parquet(f"{model_dir}/model")
    ancestors = (
        elements.select("software").distinct().withColumn("node", expr(_ANCESTORS))
    )
    suggestions_by_software = (
        join_on(ancestors, model, ["node"], "inner")
        .groupBy("software")
        .agg(max_by("suggestions", size("node")).alias("suggestions"))
    )
    return join_on(elements, suggestions_by_software, ["software"]).select(
        *elements.columns, inline("suggestions")
    )


def predict_advisories(
    network_elements: DataFrame,
    advisories: DataFrame,
    model_dir: str,
    suggestions: int = 5,
) -> Scored:
    """Train on 80% of scanned elements, save the model, and predict for all other elements."""
    findings = materialize(distinct_findings(advisories))
    split = (
        when(~col("scanned"), "unscanned")
        .when(col("ne_instance_id") % TEST_MODULUS == 0, "test")
        .otherwise("train")
    )
    elements = materialize(
        flag_matches(
            build_element_lookup(network_elements), findings, ELEMENT_KEY, "scanned"
        ).select(
            *ELEMENT_KEY, split.alias("split"), expr(_SOFTWARE_PATH).alias("software")
        )
    )
    model = fit_advisory_model(
        elements.filter("split = 'train'"), findings, suggestions
    )
    model.write.parquet(f"{model_dir}/model")

    predictions = materialize(
        suggest_advisories(elements.filter("split != 'train'"), model_dir).select(
            *ELEMENT_KEY, "suggestion_rank", "split", ADVISORY_ID, "score"
        )
    )
    metrics = flag_matches(
        predictions.filter("split = 'test'"), findings, FINDING_KEY, "is_true"
    ).selectExpr("count(*) AS test_suggestions", "avg(int(is_true)) AS true_share")
    return report_metrics(predictions, metrics, model_dir)


def unscanned_advisory_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest five likely advisories for each device whose report counts are blank."""
    tables = read_tables(spark, data_dir, "network_elements", "advisories")
    return predict_advisories(*tables, new_scratch_path(spark, "model")).rows
