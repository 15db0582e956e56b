"""Tests that sketch-based estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.comparing import run_reference_sql, records
from tillbook.facts.estimates import (
    QUANTILES,
    approx_customers_per_request,
    approx_fact_sizes,
    approx_line_quantiles,
)

pytestmark = pytest.mark.parametrize(
    "tables", ["sample_dir", "awkward_dir", "empty_dir"]
)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_customers_per_request(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = {
        row["request_id"]: row
        for row in records(approx_customers_per_request(spark, data_dir))
    }
    exact_rows = run_reference_sql(data_dir, "exact_customers_per_request")
    assert estimates == {
        row["request_id"]: row | {"customers": approx_count(row["customers"])}
        for row in exact_rows
    }


def test_line_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    revenues_by_category = {}
    for sale in run_reference_sql(data_dir, "enrich_sales"):
        revenues_by_category.setdefault(sale["category"], []).append(
            round(sale["revenue"], 8)
        )

    estimates = records(approx_line_quantiles(spark, data_dir))

    assert sorted(row["category"] for row in estimates) == sorted(revenues_by_category)
    for row in estimates:
        revenues = sorted(revenues_by_category[row["category"]])
        summary_stats = (row["transactions"], row["min_revenue"], row["max_revenue"])
        assert summary_stats == pytest.approx(
            (len(revenues), revenues[0], revenues[-1])
        )
        for name, quantile in QUANTILES.items():
            assert (
                bisect_left(revenues, round(row[name], 8))
                <= (quantile + 0.005) * len(revenues) + 1
            )
            assert (
                bisect_right(revenues, round(row[name], 8))
                >= (quantile - 0.005) * len(revenues) - 1
            )


def test_fact_sizes(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    lines = [
        {
            "store": row["store_id"],
            "article": row["article_id"],
            "day": day,
            "week": day.isocalendar()[:2],
        }
        for row in run_reference_sql(data_dir, "parsed_transactions")
        if (day := row["written_day"])
    ]

    estimates = records(approx_fact_sizes(spark, data_dir))

    assert len(estimates) == 5
    for row in estimates:
        distinct_keys = {
            tuple(line[dimension] for dimension in row["grain"].split("_"))
            for line in lines
        }
        assert (row["lines"], row["fact_rows"]) == (
            len(lines),
            approx_count(len(distinct_keys)),
        )
        assert row["compression"] == (len(lines) / row["fact_rows"] if lines else None)
