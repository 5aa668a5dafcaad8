"""Compare results with what DuckDB computes from the same files."""

import json
from collections import Counter
from pathlib import Path

import duckdb


def run_sql(data_dir, sql):
    """Return the result of ``sql`` over the tables of a data folder, as an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir, sql):
    """Return the result of ``sql`` as a list of tuples."""
    return list(zip(*[column.to_pylist() for column in run_sql(data_dir, sql).columns]))


def _normalize_value(column, value):
    if column == "record":
        return json.dumps(json.loads(value))
    if isinstance(value, float):
        return f"{value:.11g}"
    return tuple(value) if isinstance(value, list) else value


def to_row_multiset(table):
    """Count the rows of an Arrow table, ignoring float noise and the spelling of JSON."""
    return Counter(
        tuple(_normalize_value(*cell) for cell in row.items())
        for row in table.to_pylist()
    )


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, in any order of rows."""
    assert actual.column_names == expected.column_names
    got = to_row_multiset(actual)
    wanted = to_row_multiset(expected)
    assert list(got - wanted)[:3] == list(wanted - got)[:3] == []


def assert_matches_sql(result, data_dir, sql):
    """Assert that a DataFrame holds what ``sql`` computes."""
    assert_same_rows(result.toArrow(), run_sql(data_dir, sql))


def collect_sorted_tuples(result, *columns):
    """Return columns of a DataFrame as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in result.select(*columns or result.columns).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _get_final_plan(result):
    result.collect()
    plan = result._jdf.queryExecution().executedPlan()
    return plan.finalPhysicalPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan


def executed_plan(result):
    """Run a DataFrame and return its final physical plan as text."""
    return _get_final_plan(result).toString()


def get_executed_plan_nodes(result, name):
    """Run a DataFrame and return the nodes of its final physical plan whose name starts so."""
    nodes = [_get_final_plan(result)]
    for node in nodes:
        children = node.children()
        nodes += [children.apply(number) for number in range(children.size())]
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
    return [node for node in nodes if node.nodeName().startswith(name)]
