"""Market basket analysis: pairwise association rules and greedy maximum coverage."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_overlap,
    asc,
    col,
    collect_list,
    desc,
    explode,
    lit,
    sequence,
    size,
    sort_array,
)

from fleetledger.operators.joins import join_on
from fleetledger.operators.rows import count_by
from fleetledger.workspace import materialize, stage

# Large baskets are split into slices of this many items to spread pair counting across tasks.
ITEMS_PER_SLICE = 64


def _collect_baskets(
    basket_items: DataFrame, basket_key: Sequence[str], item_col: str
) -> DataFrame:
    return basket_items.groupBy(*basket_key).agg(
        sort_array(collect_list(item_col)).alias("items")
    )


def _count_cooccurrences(baskets: DataFrame) -> DataFrame:
    """Count the baskets containing each item pair, merging and weighting identical baskets first.

    Pairs are aggregated map-side, so only their partial counts are shuffled.
    """
    slice_starts = sequence(lit(1), size("items") - 1, lit(ITEMS_PER_SLICE))
    slices = baskets.filter("size(items) > 1").withColumn(
        "start", explode(slice_starts)
    )
    return (
        count_by(slices, ["items", "start"], "baskets")
        .selectExpr(
            "*", f"posexplode(slice(items, start, {ITEMS_PER_SLICE})) AS (step, one)"
        )
        .selectExpr(
            "one",
            "explode(slice(items, start + step + 1, size(items))) AS other",
            "baskets",
        )
        .groupBy("one", "other")
        .agg(F.sum("baskets").alias("pair_count"))
    )


def mine_pair_rules(
    basket_items: DataFrame,
    basket_key: Sequence[str],
    item_col: str,
    min_count: int,
    min_support: float,
    min_confidence: float,
) -> DataFrame:
    """Return all pairwise ``antecedent`` -> ``consequent`` rules that meet the thresholds.

    ``basket_items`` has one row per basket and item. As in Apriori, infrequent items are pruned
    first. At most (mean basket size / ``min_support``) items remain regardless of the number of
    baskets, which bounds the array collected for each basket.
    """
    basket_items = materialize(basket_items)
    total_baskets = max(basket_items.select(*basket_key).distinct().count(), 1)

    def is_frequent(count_col: str) -> Column:
        return (col(count_col) >= min_count) & (
            col(count_col) / total_baskets >= min_support
        )

    frequent_items = stage(
        count_by(basket_items, [item_col], "baskets").filter(is_frequent("baskets"))
    )
    baskets = _collect_baskets(
        join_on(basket_items, frequent_items, [item_col], "semi"), basket_key, item_col
    )
    rules = (
        _count_cooccurrences(baskets)
        .filter(is_frequent("pair_count"))
        .selectExpr(
            "stack(2, one, other, other, one) AS (antecedent, consequent)", "pair_count"
        )
    )
    for side in ("antecedent", "consequent"):
        rules = join_on(rules, frequent_items.toDF(side, f"{side}_count"), [side])
    confidence = col("pair_count") / col("antecedent_count")
    return rules.filter(confidence >= min_confidence).select(
        "antecedent",
        "consequent",
        "pair_count",
        (col("pair_count") / total_baskets).alias("support"),
        confidence.alias("confidence"),
        (confidence / (col("consequent_count") / total_baskets)).alias("lift"),
    )


def greedy_cover(
    basket_items: DataFrame, basket_key: Sequence[str], item_col: str, picks: int
) -> DataFrame:
    """Greedily select up to ``picks`` items, each covering the most baskets not yet covered.

    ``basket_items`` has one row per basket and item, with item IDs from a bounded catalogue. Ties
    are broken by lowest item ID. Identical baskets are merged once; each iteration then runs one
    aggregation over them and collects a single row to the driver.
    """
    baskets = materialize(
        count_by(
            _collect_baskets(basket_items, basket_key, item_col), ["items"], "baskets"
        )
    )
    total_baskets = baskets.agg(F.sum("baskets")).first()[0] or 0
    selections = []
    covered_count = 0
    selected_items = array().cast(baskets.schema["items"].dataType)
    gain_expr = F.sum("baskets").alias("gain")
    sort_order = [desc("gain"), asc(item_col)]
    while len(selections) < picks and covered_count < total_baskets:
        uncovered = baskets.filter(~arrays_overlap("items", selected_items))
        candidates = uncovered.selectExpr(f"explode(items) AS {item_col}", "baskets")
        best_item, gain = (
            candidates.groupBy(item_col).agg(gain_expr).orderBy(*sort_order).first()
        )
        selected_items = array_append(selected_items, best_item)
        covered_count += gain
        selections.append(
            (
                len(selections) + 1,
                best_item,
                gain,
                covered_count,
                covered_count / total_baskets,
            )
        )
    columns = ("pick_no", item_col, "newly_reached", "total_reached", "reached_share")
    types = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.float64())
    result = pa.Table.from_pylist(
        [dict(zip(columns, selection)) for selection in selections],
        pa.schema(zip(columns, types)),
    )
    return basket_items.sparkSession.createDataFrame(result)
