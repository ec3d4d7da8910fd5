"""Test that upserts, restatements and refits are order-independent, idempotent and crash-safe."""

from datetime import date, datetime
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from demandloom.columns import SERIES_KEYS
from demandloom.models import PerSeries, SeasonalNaive
from demandloom.operators.forecasting import compute_ensemble_forecast, fit_models
from demandloom.operators.panel import observed_months, to_histories
from demandloom.plans.publishing import merge_runs
from demandloom.plans.restatement import RevisedPanel, SeriesForecasts
from demandloom.queries import published, updates
from demandloom.queries.inputs import (
    SERIES_KEYS_SQL,
    PANEL,
    LATEST_REVISIONS_CTE,
    load_ensemble,
    load_matrix,
)
from demandloom.sources import batch_tables
from demandloom.sources.batch_tables import BatchTable, KeyedTable
from demandloom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    executed_plan,
    make_df,
    make_series_matrix,
    run_sql,
    session_settings,
)


def counts(spark, *rows):
    return make_df(spark, "key string, n bigint", rows)


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_named_append_is_idempotent_and_ignores_partial_writes(spark, output):
    BatchTable(spark, output).append(counts(spark, ("a", 1)), "first")
    # Simulate the partial output left by a crash mid-write.
    partial_batch_dir = Path(output, "000000002-batch-second")
    partial_batch_dir.mkdir()
    (partial_batch_dir / "part-00000.parquet").write_text("half a file")
    assert_same_rows(BatchTable(spark, output).read(), [("a", 1)])
    for name in ("first", "second", "second"):
        BatchTable(spark, output).append(counts(spark, ("b", 2)), name)
    assert_same_rows(BatchTable(spark, output).read(), [("a", 1), ("b", 2)])


def test_upserts_are_combined_across_snapshots(spark, output):
    for batch_id in (0, 1, 1, 2, 2, 3, 4, 5):
        table = KeyedTable(spark, output, ["key"], add_up, check_every=2)
        table.upsert(
            counts(spark, ("all", 1), ("all", 1), (f"only{batch_id}", batch_id)),
            str(batch_id),
        )
        assert_same_rows(
            table.read(),
            [
                ("all", 2 * batch_id + 2),
                *((f"only{n}", n) for n in range(batch_id + 1)),
            ],
        )
    active_dirs = {Path(name).parent.name for name in table.read().inputFiles()}
    assert {Path(path).name for path in table.superseded()} == {
        path.name for path in Path(output).iterdir()
    } - active_dirs
    assert len(active_dirs) == 2


def test_read_unmerged_returns_latest_snapshot_and_subsequent_upserts(spark, output):
    table = KeyedTable(spark, output, ["key"], add_up)
    table.upsert(counts(spark, ("superseded", 1)))
    table.replace(counts(spark, ("a", 2)))
    table.upsert(counts(spark, ("a", 3)))
    assert_same_rows(table.read_unmerged(), [("a", 2), ("a", 3)])


def test_small_upserts_do_not_rewrite_a_large_table(spark, output):
    table = KeyedTable(spark, output, ["key"], add_up, check_every=1)
    table.replace(spark.range(20_000).selectExpr("string(id) AS key", "id AS n"))
    for _ in range(3):
        table.upsert(counts(spark, ("7", 1)))
    assert table.superseded() == []
    assert_same_rows(table.read().where("key IN ('7', '8')"), [("7", 10), ("8", 8)])


def test_upsert_without_combine_function_replaces_all_rows_for_matching_keys(
    spark, output
):
    table = KeyedTable(spark, output, ["key"])
    table.upsert(counts(spark, ("a", 1), ("a", 2), ("b", 3), ("c", 0)))
    table.upsert(counts(spark, ("a", 4), ("c", 5)))
    table.upsert(counts(spark, ("c", 6), ("c", 7)))
    assert_same_rows(table.read(), [("a", 4), ("b", 3), ("c", 6), ("c", 7)])


@pytest.mark.parametrize("combine", [add_up, None])
def test_upsert_lists_directory_once_and_read_scans_snapshot_once(
    spark, output, combine
):
    table = KeyedTable(spark, output, ["key"], combine)
    for name in ("first", "second", "third"):
        with mock.patch.object(
            batch_tables, "entries", wraps=batch_tables.entries
        ) as entries_spy:
            table.upsert(counts(spark, ("a", 1), (name, 1)), name)
        assert entries_spy.call_count == 1
    full_plan_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with session_settings(spark, full_plan_conf):
        assert executed_plan(table.read()).count("-snapshot-first") == 1
    assert table.names() == ["first", "second", "third"]
    assert_same_rows(table.read_batch("second"), [("a", 1), ("second", 1)])


def test_rejects_path_traversal_in_batch_name(spark, output):
    with pytest.raises(ValueError, match="may hold only"):
        BatchTable(spark, output).append(counts(spark, ("a", 1)), "../elsewhere")


def test_reading_unwritten_table_raises(spark, output):
    with pytest.raises(FileNotFoundError, match="Nothing has been stored"):
        BatchTable(spark, output).read()


def test_merge_runs_handles_reverse_order_and_replays(spark, odd, output):
    archive = read_table(spark, odd, "forecast_archive")
    for run_month in observed_months(archive, "run_month")[::-1] * 2:
        merged = merge_runs(archive.where(col("run_month") == run_month), output)
    assert_same_rows(merged, run_sql(published.CURRENT_FORECAST_UPSERT_SQL, odd))


def test_revisions_handle_out_of_order_and_replayed_batches(spark, odd, output):
    revisions = read_table(spark, odd, "cell_revisions")
    for batch_id in (2, 0, 1, 0):
        panel = RevisedPanel(spark, output)
        panel.start_from(load_matrix(spark, odd).panel())
        panel.apply(revisions.where(col("revision_id") % 3 == batch_id))
    assert_same_rows(panel.read(), run_sql(updates.APPLY_REVISIONS_SQL, odd))
    invalid_revisions_sql = """SELECT DISTINCT revision_id, if(product_name || customer_name IS NULL, 'missing_name', 'bad_label')
        FROM cell_revisions WHERE product_name || customer_name IS NULL
            OR try_strptime(month_label, '%y-%b') IS NULL OR length(month_label) <> 6"""
    assert_same_rows(
        panel.set_aside.read().select("revision_id", "reason"),
        run_sql(invalid_revisions_sql, odd),
    )


def test_revising_large_panel_bounds_partition_size(spark, output, monkeypatch):
    monkeypatch.setattr(batch_tables, "ROWS_PER_TASK", 100)
    panel = RevisedPanel(spark, output)
    panel.start_from(make_series_matrix(spark, np.ones((600, 3))).panel())
    panel.apply(
        make_df(
            spark,
            "cell_revisions",
            [(1, "p007", "c", "19-Feb", 5.0, datetime(2025, 1, 1))],
        )
    )
    cells = panel.read().withColumn("task", spark_partition_id()).toPandas()
    assert len(cells) == 1800 and cells.groupby("task").size().max() < 200
    assert cells.groupby(SERIES_KEYS)["task"].nunique().max() == 1
    assert_same_rows(
        panel.read().where("outcome != 'kept'"),
        [("p007", "c", date(2019, 2, 1), 5.0, "updated", 1)],
    )


def test_incremental_refresh_matches_full_recompute_on_merged_panel(spark, odd):
    changed_series_sql = f"""WITH {PANEL}, {LATEST_REVISIONS_CTE}
        SELECT {SERIES_KEYS_SQL}, count(*)::INT AS changed_cells FROM winners LEFT JOIN panel USING ({SERIES_KEYS_SQL}, month)
        WHERE winners.qty IS DISTINCT FROM panel.qty GROUP BY ALL"""
    merged = spark.createDataFrame(run_sql(updates.APPLY_REVISIONS_SQL, odd))
    full_forecast = compute_ensemble_forecast(
        fit_models(to_histories(merged), load_ensemble(spark, odd))
    )
    refreshed = updates.refresh_changed_series(spark, odd)
    assert not refreshed.isEmpty()
    expected = full_forecast.join(
        spark.createDataFrame(run_sql(changed_series_sql, odd)), SERIES_KEYS
    )
    assert_same_rows(refreshed, expected.select(refreshed.columns), tolerance=0)


def test_refresh_refits_and_replaces_only_changed_series(spark, output):
    fit_count = spark.sparkContext.accumulator(0)

    def make_counted_model():
        fit_count.add(1)
        return SeasonalNaive()

    def make_revisions_df(*cells):
        rows = [
            (n, product, "c", label, qty, datetime(2025, 1, 1))
            for n, (product, label, qty) in enumerate(cells)
        ]
        return make_df(spark, "cell_revisions", rows)

    matrix = make_series_matrix(spark, np.arange(3)[:, None] + np.ones(12))
    forecasts = SeriesForecasts(
        spark, output, {"naive": PerSeries(make_counted_model)}, horizon=1
    )
    forecasts.fit_all(matrix)
    cells = [("p000", "19-Jan", 50.0), ("p001", "19-Jan", 2.0), ("p002", "20-Jan", 3.0)]
    january = date(2020, 1, 1)
    february = date(2020, 2, 1)
    expected = [
        ("p000", "c", january, 1, 50.0, 0),
        ("p001", "c", january, 0, 2.0, 0),
        ("p002", "c", february, 1, 3.0, 0),
    ]
    for expected_fit_count in (5, 7):
        forecasts.refresh(matrix, make_revisions_df(*cells))
        assert fit_count.value == expected_fit_count
        assert_same_rows(forecasts.read(), expected)

    forecasts.refresh(matrix, make_revisions_df(*cells, ("p000", "19-JAN", 1.0)))
    assert_same_rows(
        forecasts.read(), [("p000", "c", january, 0, 1.0, 0), *expected[1:]]
    )
