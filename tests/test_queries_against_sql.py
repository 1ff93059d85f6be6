"""Tests that compare every query expressible in SQL against its DuckDB reference."""

import numpy as np
import pytest

from slotcast.operators.coverage import monthly_coverage
from slotcast.queries import (
    evaluation,
    evaluation_sql,
    forecasting,
    forecasting_sql,
    ingest,
    ingest_sql,
    live,
    live_sql,
    panel,
    panel_sql,
    training,
    training_sql,
)
from slotcast.queries.dataset import Dataset
from tests.comparing import assert_rows_equal, run_sql

SQL_MODULE_BY_QUERY_MODULE = {
    ingest: ingest_sql,
    panel: panel_sql,
    training: training_sql,
    forecasting: forecasting_sql,
    evaluation: evaluation_sql,
    live: live_sql,
}
SQL_REFERENCE_CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for query_module, sql_module in SQL_MODULE_BY_QUERY_MODULE.items()
    for name, query in vars(query_module).items()
    if getattr(query, "__module__", None) == query_module.__name__
    and hasattr(sql_module, name.upper())
]


@pytest.fixture(params=["awkward_tables", "supplied_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(("query", "sql"), SQL_REFERENCE_CASES)
def test_query_matches_sql(spark, tables, query, sql):
    assert_rows_equal(query(spark, tables), run_sql(tables, sql))


def test_monthly_coverage_is_close_to_exact_counts(spark, tables):
    estimated = (
        ingest.approx_monthly_coverage(spark, tables).toPandas().set_index("month")
    )
    exact = (
        run_sql(tables, ingest_sql.EXACT_MONTHLY_COVERAGE)
        .to_pandas()
        .set_index("month")
    )
    assert estimated.n_lines.to_dict() == exact.n_lines.to_dict()
    for name in ("rides", "ride_days", "ride_slots"):
        abs_error = (estimated.loc[exact.index, f"approx_{name}"] - exact[name]).abs()
        assert (abs_error <= np.maximum(0.05 * exact[name], 2)).all()


def test_monthly_coverage_ignores_duplicates_and_row_order(spark, tables):
    readings = Dataset(spark, tables).readings()
    baseline_coverage, duplicated_coverage = (
        monthly_coverage(df).drop("n_lines")
        for df in (readings, readings.union(readings).repartition(7))
    )
    assert_rows_equal(duplicated_coverage, baseline_coverage.toArrow())


@pytest.mark.parametrize(
    ("query", "values_sql", "percents"),
    [
        (ingest.approx_wait_quantiles, ingest_sql.RUNNING_WAITS, (10, 50, 90)),
        (
            evaluation.approx_error_quantiles,
            evaluation_sql.ABSOLUTE_ERRORS,
            (50, 90, 95),
        ),
    ],
    ids=["waits", "errors"],
)
def test_quantile_rank_error_is_within_one_percent(
    spark, tables, query, values_sql, percents
):
    groups = run_sql(tables, values_sql).to_pandas()
    estimates = query(spark, tables).toPandas()
    joined = groups.merge(estimates)
    assert len(joined) == len(groups) == len(estimates)
    for row in joined.to_dict("records"):
        values = row["values"]
        assert row["n"] == len(values)
        assert row.get("max_error", values.max()) == values.max()
        for percent in percents:
            estimate = row[f"p{percent}"]
            assert estimate in values
            assert 100 * np.mean(values < estimate) <= percent + 1
            assert 100 * np.mean(values <= estimate) >= percent - 1
