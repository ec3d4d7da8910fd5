"""Test that sketch estimates stay within their documented error bounds."""

import numpy as np
import pytest
from pyspark.sql.functions import count_distinct

from demandloom.columns import SERIES_KEYS
from demandloom.operators.sketches import (
    estimate_distinct_counts,
    estimate_demand_quantiles,
    find_heavy_hitters,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def many_lines(spark):
    """Return skewed order lines with cardinality far above any sketch's capacity; one customer has a third of them."""
    return spark.range(150_000, numPartitions=3).selectExpr(
        "if(id % 7 = 0, concat('common', id % 31), concat('rare', id)) AS product_name",
        "if(id % 3 = 0, 'dominant', concat('c', id % 40000)) AS customer_name",
        "add_months(DATE '2023-11-01', id % 4) AS month",
        "double(pmod(hash(id), 1000) - 20) AS qty",
    )


def assert_heavy_hitters(result, lines):
    lines = lines[lines["qty"] > 0]
    total_qty = lines["qty"].sum()
    estimates = result.toPandas().set_index(["dimension", "name"])["estimated_qty"]
    for dimension in ("product", "customer"):
        exact_qty = lines.groupby(f"{dimension}_name")["qty"].sum()
        estimated_qty = estimates[dimension]
        assert set(exact_qty.index[exact_qty >= 0.005 * total_qty]) <= set(
            estimated_qty.index
        )
        assert exact_qty[estimated_qty.index].min() >= 0.0045 * total_qty
        assert (
            (exact_qty[estimated_qty.index] - estimated_qty)
            .between(-1e-6, 0.0005 * total_qty)
            .all()
        )


def test_distinct_counts_are_accurate_and_independent_of_order_and_duplicates(
    many_lines,
):
    estimates = estimate_distinct_counts(many_lines)
    overall = estimates.where("period = 'all'").first()
    exact = many_lines.select(
        *map(count_distinct, SERIES_KEYS), count_distinct(*SERIES_KEYS)
    )
    assert overall[1:] == pytest.approx(tuple(exact.first()), rel=0.03)
    assert_same_rows(
        estimate_distinct_counts(many_lines.union(many_lines).repartition(5)), estimates
    )


def test_quantiles_are_within_rank_error(many_lines):
    qty_by_month = (
        many_lines.where("qty > 0").toArrow().to_pandas().groupby("month")["qty"]
    )
    for month, _, *estimates in estimate_demand_quantiles(many_lines).collect():
        values = qty_by_month.get_group(month)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                np.mean(values < estimate) - 0.002
                <= quantile
                <= np.mean(values <= estimate) + 0.002
            )


def test_finds_heavy_hitters_in_high_cardinality_input(many_lines):
    assert_heavy_hitters(
        find_heavy_hitters(many_lines), many_lines.toArrow().to_pandas()
    )
