"""Scalability tests for cluster execution: physical plans, key skew and shared storage."""

import re
from datetime import date
from types import SimpleNamespace
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, spark_partition_id

from demandloom import runtime
from demandloom.operators import accuracy, segment_review, selection, similarity, skew
from demandloom.operators.ordering import (
    exact_quantile,
    value_counts,
    with_running_totals,
)
from demandloom.operators.skew import SkewedKey
from demandloom.queries.catalog import all_queries
from demandloom.sources.order_lines import build_warehouse_lines
from demandloom.sources.order_sheet import sheet_matrix
from demandloom.sources.tables import read_table
from tests.support import assert_same_rows, executed_plan, session_settings

# Disable automatic broadcast joins and AQE partition coalescing so Spark plans small data as if it were large.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(
        spark, LARGE_DATA_CONF | {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(4000, numPartitions=4).selectExpr(
        "id", "id % 2 * (id % 97) AS key", "double(id % 61) AS value"
    )


@pytest.fixture
def underestimated(spark, as_if_large):
    """Yield a matrix of 2,000 series that exceeds 1 MB but that Spark estimates below a 256 kB broadcast threshold."""
    month_exprs = (
        f"double(hash(id, {offset}) % 9) AS m{2019 + offset // 12}_{offset % 12 + 1:02d}"
        for offset in range(81)
    )
    sheet_df = runtime.stage_to_parquet(
        spark.range(2000).selectExpr(
            "string(id) AS product_name", "'c' AS customer_name", *month_exprs
        )
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"}):
        yield sheet_matrix(sheet_df)


def partition_sizes(df):
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("training_set", 1),
        ("model_features", 1),
        ("future_calendar", 1),
        ("ensemble_mean", 1),
        ("forecast_changes", 1),
        ("monthly_demand", 2),
        ("forecast_tracking_signal", 2),
        ("dense_panel", 3),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_python_udfs(
    spark, small, name, shuffles
):
    plan = executed_plan(all_queries()[name](spark, small))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|Arrow", plan)


def test_all_models_are_fitted_in_one_pass(spark, small):
    assert (
        executed_plan(all_queries()["holdout_backtest"](spark, small)).count(
            "MapInArrow"
        )
        == 1
    )


def test_small_input_keeps_full_parallelism(spark, small):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}
    ):
        assert len(
            partition_sizes(all_queries()["forecast_sarima"](spark, small))
        ) == runtime.default_partition_count(spark)


@pytest.mark.parametrize(
    ("name", "pushed"), [("select_series", "EqualTo"), ("top_series_filter", "In")]
)
def test_name_filters_are_pushed_down_to_scan(spark, small, name, pushed):
    scans = re.findall("FileScan .*", executed_plan(all_queries()[name](spark, small)))
    assert scans and all(
        f"{pushed}(product_name" in scan and "remarks" not in scan for scan in scans
    )


@pytest.mark.parametrize(
    "measure",
    [accuracy.implausible_series, accuracy.accuracy_by_lead, accuracy.value_added],
)
def test_accuracy_metrics_do_not_broadcast_matrix(spark, underestimated, measure):
    forecast_exprs = [
        "DATE '2025-01-01' AS run_month",
        "DATE '2025-02-01' AS target_month",
        "99D AS forecast",
    ]
    archive_df = spark.range(2000).selectExpr(
        "string(id) AS product_name", "'c' AS customer_name", *forecast_exprs
    )
    assert "Broadcast" not in executed_plan(measure(archive_df, underestimated))


def test_silhouette_label_join_does_not_broadcast_matrix(spark, underestimated):
    labels_df = spark.range(2000).selectExpr(
        "string(id) product_name", "'c' customer_name", "int(id % 3) cluster_group"
    )
    with mock.patch.object(
        segment_review, "materialize", wraps=runtime.materialize
    ) as materialize_spy:
        assert (
            segment_review.compute_silhouette_scores(
                underestimated.materialized(), labels_df
            ).count()
            == 2000
        )
    assert "Broadcast" not in executed_plan(materialize_spy.call_args.args[0])


def test_neighbour_search_uses_bounded_partitions_without_broadcasting_series(
    underestimated, monkeypatch
):
    plan = executed_plan(similarity.find_nearest_neighbours(underestimated))
    assert not re.search(r"BroadcastHashJoin \[product_name|BuildLeft", plan)
    monkeypatch.setattr(similarity, "BLOCKS_PER_TASK", 1)
    plan = executed_plan(similarity.find_nearest_neighbours(underestimated, orders=3))
    assert re.search(r"hashpartitioning\(block#\w+, 9\)", plan)


def test_running_totals_match_window_functions(skewed):
    order = [desc("value"), "id"]
    totals_df = with_running_totals(
        skewed, ["key"], order, {"count": lit(1), "value": col("value")}
    )
    window = Window.partitionBy("key")
    window_cols = [
        row_number().over(window.orderBy(order)),
        *map(F.sum("value").over, (window.orderBy(order), window)),
    ]
    expected_df = skewed.select("id", *window_cols)
    assert_same_rows(
        totals_df.select("id", "running_count", "running_value", "overall_value"),
        expected_df,
    )


def test_exact_quantiles_match_numpy(skewed):
    probabilities = [0, 0.1, 0.5, 0.9, 1]
    result_df = (
        value_counts(skewed, ["key"], "value")
        .groupBy("key")
        .agg(*(exact_quantile("value", p) for p in probabilities))
    )
    groups = skewed.toPandas().groupby("key")["value"]
    assert_same_rows(
        result_df,
        [(key, *np.quantile(values, probabilities).tolist()) for key, values in groups],
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_spreads_hot_key_across_partitions(skewed, how):
    lookup_df = skewed.where("key < 90").groupBy("key").count()
    joined_df = SkewedKey(skewed, "key", "id", min_rows=500).join(
        skewed, lookup_df, how
    )
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert (
        max(partition_sizes(joined_df))
        < 2000
        < max(partition_sizes(skewed.join(lookup_df, "key")))
    )


@pytest.mark.parametrize(
    "name", ["cold_start_forecast", "pooled_forecast", "reconcile_forecasts"]
)
def test_splitting_hot_keys_preserves_results(spark, odd, monkeypatch, name):
    expected = all_queries()[name](spark, odd).toArrow()
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 2)
    assert_same_rows(all_queries()[name](spark, odd), expected, tolerance=1e-7)


def test_top_n_join_fallback_matches_in_list_filter(spark, odd, monkeypatch):
    filtered_df = all_queries()["top_series_filter"](spark, odd)
    monkeypatch.setattr(selection, "MAX_LISTED_NAMES", 3)
    joined_df = all_queries()["top_series_filter"](spark, odd)
    assert "Broadcast" not in executed_plan(joined_df)
    assert_same_rows(joined_df, filtered_df)


@pytest.mark.parametrize("count", [selection.MAX_LISTED_NAMES, 5000])
def test_top_n_avoids_sorting_all_names_in_one_task(spark, count):
    totals_df = spark.range(6000).selectExpr(
        "string(id < 0) dimension", "string(id) name", "-id total_qty"
    )
    top_names_df = selection.top_names_per_dimension(totals_df, count)
    plan = executed_plan(top_names_df)
    dimension_only_window = re.search(
        r"windowspecdefinition\(dimension#\d+, total_qty", plan
    )
    assert (
        re.search("WindowGroupLimit.*Partial", plan)
        if count < 5000
        else not dimension_only_window
    )
    assert_same_rows(
        top_names_df.select("name", "rank"),
        [(str(number), number + 1) for number in range(count)],
    )


def test_aqe_splits_skewed_order_key(spark, small):
    other_tables = [
        read_table(spark, small, name)
        for name in ("orders", "part", "customer", "nation")
    ]
    lineitem_df = spark.range(60_000, numPartitions=8).selectExpr(
        "1L l_orderkey", "1L l_partkey", "rand(1) l_quantity"
    )
    conf_keys = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    with session_settings(
        spark, {f"spark.sql.adaptive.{key}": "10000" for key in conf_keys}
    ):
        plan = executed_plan(
            build_warehouse_lines(
                runtime.materialize(lineitem_df), *other_tables, date(2002, 1, 1)
            )
        )
    assert plan.count("skew=true") == 4


def test_collect_bounded_raises_above_row_limit(skewed):
    with pytest.raises(ValueError, match="more than 10 groups"):
        runtime.collect_bounded(skewed, 10, "groups")


def test_work_folders_are_unique_and_under_shared_folder(spark):
    assert runtime.new_work_folder(spark, "job").startswith(
        runtime.get_shared_folder(spark)
    )
    assert runtime.new_work_folder(spark, "job") != runtime.new_work_folder(
        spark, "job"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
