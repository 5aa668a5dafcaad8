"""Test that deduplication joins use the corpus's doc_id buckets when broadcasting is unavailable."""

import pytest

from fleetledger.llm import near_dedup, substring_dedup
from fleetledger.llm.near_dedup import drop_near_duplicates
from fleetledger.llm.substring_dedup import drop_repeated_passages
from tests.comparing import get_executed_plan_nodes
from tests.llm.corpus import documents, generate_words, replace_words


@pytest.fixture(scope="module")
def bucketed(spark):
    texts = [replace_words(generate_words(n // 2, 150), n) for n in range(20)]
    corpus_df = documents(spark, texts).select("doc_id", "text")
    corpus_df.write.bucketBy(3, "doc_id").saveAsTable("corpus")
    return spark.table("corpus")


@pytest.mark.parametrize(
    ("operator", "module", "fetching"),
    [
        (drop_near_duplicates, near_dedup, "_confirmed_links"),
        (drop_repeated_passages, substring_dedup, "_fetch_excerpts"),
    ],
    ids=["documents", "passages"],
)
def test_corpus_joins_use_bucketed_scan(
    bucketed, without_broadcasts, monkeypatch, operator, module, fetching
):
    captured_dfs = []
    original_fetch = getattr(module, fetching)
    monkeypatch.setattr(
        module,
        fetching,
        lambda *args: captured_dfs.append(original_fetch(*args)) or captured_dfs[-1],
    )
    for joined_df in (operator(bucketed), captured_dfs[0]):
        (scan,) = get_executed_plan_nodes(
            joined_df, "Scan parquet spark_catalog.default.corpus"
        )
        assert scan.bucketedScan()
