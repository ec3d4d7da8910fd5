"""Test each streaming job with out-of-order input, a crash after a batch is written, and a restart."""

from collections import defaultdict
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from demandloom.columns import SERIES_KEYS
from demandloom.operators.published import get_latest_run
from demandloom.queries import updates
from demandloom.queries.inputs import LINES_CTE
from demandloom.sources.batch_tables import BatchTable
from demandloom.sources.csv_folder import stream_folder
from demandloom.sources.tables import read_table, stream_table
from demandloom.streaming import (
    ForecastConsumption,
    HistoryPanel,
    LatestRevisions,
    MonthClose,
    MonthlyDemand,
    TopSeries,
)
from demandloom.streaming.job import STATE_STORE_DEFAULTS
from tests import slow_csv
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    executed_plan,
    make_df,
    run_sql,
    session_settings,
)

JAN = datetime(2025, 1, 15)
FEB = datetime(2025, 2, 2)
JAN_CLOSE = datetime(2025, 2, 6)

# Synthetic batches, in order: all lines invalid, edge-case values, empty, late lines and returns, duplicates only.
EDGE_CASE_BATCHES = [
    [
        (1, None, "x", JAN, JAN_CLOSE, 1.0),
        (2, "a", None, JAN, JAN_CLOSE, 1.0),
        (3, "a", "x", None, JAN_CLOSE, 1.0),
    ],
    [
        *[(4, "a", "x", JAN, JAN, 2.0)] * 2,
        (5, "", "x", JAN, JAN, None),
        (6, "b", "", FEB, FEB, float("nan")),
    ],
    [],
    [
        (7, "a", "x", JAN, JAN_CLOSE, -2.0),
        (8, "a", "x", FEB, FEB, 0.5),
        (4, "a", "x", JAN, JAN, 2.0),
    ],
    [(7, "a", "x", JAN, JAN_CLOSE, -2.0)],
]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends a Parquet file to a temporary source table and returns the table as a stream."""

    def add_file(table_name, rows):
        table_dir = tmp_path / "feed" / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            rows, table_dir / f"delivery{len(list(table_dir.iterdir()))}.parquet"
        )
        return stream_table(spark, str(table_dir.parent), table_name)

    return add_file


@pytest.fixture
def run_with_a_crash(odd, deliver):
    """Return a function that streams a table in three batches, each through a new job instance.

    The second run crashes between the write and the checkpoint. The function returns a new instance to read from.
    """

    def run(job_factory, table_name):
        rows = pq.read_table(f"{odd}/{table_name}.parquet")
        first, second, third = (
            rows.take(indices) for indices in np.array_split(np.arange(len(rows)), 3)
        )
        job_factory().catch_up(deliver(table_name, first))

        def store_and_crash(batch, batch_name):
            job_factory().store(batch, batch_name)
            raise OSError("crash before the checkpoint")

        failing_job = job_factory()
        failing_job.store = store_and_crash
        with pytest.raises(
            StreamingQueryException, match="crash before the checkpoint"
        ):
            failing_job.catch_up(deliver(table_name, second))

        job_factory().catch_up(deliver(table_name, third))
        return job_factory()

    return run


@pytest.fixture
def scanned(monkeypatch):
    """Record the node name and columns of each leaf in the optimized plan of the latest write to each table."""
    scans, original_write = {}, BatchTable._write

    def record_and_write(table, writes, rows, kind, name):
        leaves = rows.select("*")._jdf.queryExecution().optimizedPlan().collectLeaves()
        leaves = map(leaves.apply, range(leaves.size()))
        scans[Path(table.path).name] = [
            (leaf.nodeName(), list(leaf.schema().fieldNames())) for leaf in leaves
        ]
        return original_write(table, writes, rows, kind, name)

    monkeypatch.setattr(BatchTable, "_write", record_and_write)
    return scans


def test_monthly_demand_recovers_from_crash(spark, odd, output, run_with_a_crash):
    job = run_with_a_crash(lambda: MonthlyDemand(spark, output), "order_lines")
    assert_same_rows(job.read(), run_sql(updates.STREAM_MONTHLY_DEMAND_SQL, odd))
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_DEFAULTS)


def test_monthly_demand_processes_batch_in_single_pass_without_caching(
    spark, small, output, scanned
):
    query = MonthlyDemand(spark, output).start(
        stream_table(spark, small, "order_lines"), availableNow=True
    )
    query.awaitTermination()
    assert [node_name for node_name, _ in scanned["monthly_demand"]] == ["LogicalRDD"]
    assert (
        query.lastProgress.numInputRows
        == read_table(spark, small, "order_lines").count()
    )
    assert query.lastProgress.stateOperators[0].numRowsUpdated == len(
        run_sql(f"WITH {LINES_CTE} FROM lines", small)
    )


def test_month_close_recovers_from_crash(spark, odd, output, run_with_a_crash):
    job = run_with_a_crash(lambda: MonthClose(spark, output), "order_lines")
    assert_same_rows(job.read(), run_sql(updates.STREAM_MONTH_CLOSE_SQL, odd))
    late_lines_sql = f"WITH {LINES_CTE} SELECT line_id FROM lines WHERE booked_at >= month + INTERVAL 1 MONTH + INTERVAL 5 DAY"
    assert_same_rows(
        job.late_lines.read().select("line_id"), run_sql(late_lines_sql, odd)
    )


def test_month_close_scans_months_snapshot_once(spark, output, deliver):
    job = MonthClose(spark, output)
    full_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    for lines in (EDGE_CASE_BATCHES[3], EDGE_CASE_BATCHES[1]):
        result = job.catch_up(
            deliver("order_lines", make_arrow_table("order_lines", lines))
        )
        with session_settings(spark, full_plan_conf):
            assert (
                executed_plan(result).count("customer_months/000000001-snapshot") == 1
            )
        assert_same_rows(job.last_booked.read(), [(JAN_CLOSE,)])


def test_month_close_retains_product_name_only_for_late_lines(spark, output, deliver):
    late_lines = [
        (2, "b", "x", JAN, JAN_CLOSE, None),
        (3, "", "x", JAN, JAN_CLOSE, 4.0),
    ]
    null_product_lines = [
        (4, None, "x", JAN, JAN, 8.0),
        (5, None, "x", JAN, JAN_CLOSE, 16.0),
    ]
    lines = [(1, "a", "x", JAN, FEB, 1.0), *late_lines, *null_product_lines] * 2
    job = MonthClose(spark, output)
    month = date(2025, 1, 1)
    prepared = job.prepare(make_df(spark, "order_lines", lines))
    assert_same_rows(
        prepared.select("line_id", "product_name"), [(1, None), (2, "b"), (3, "")]
    )
    result = job.catch_up(
        deliver("order_lines", make_arrow_table("order_lines", lines))
    )
    assert_same_rows(result, [("x", month, 1.0, 4.0, 2, True)])
    assert_same_rows(
        job.late_lines.read(),
        [(2, "b", "x", month, 0.0, JAN_CLOSE), (3, "", "x", month, 4.0, JAN_CLOSE)],
    )


def test_month_close_tolerates_missing_or_stale_last_booked_table(
    spark, output, deliver
):
    def count_closed_after(line_id, booked_at, update_last_booked):
        job = MonthClose(spark, output)
        if not update_last_booked:
            job.last_booked.replace = mock.Mock()
        lines = make_arrow_table(
            "order_lines", [(line_id, "a", "x", booked_at, booked_at, 1.0)]
        )
        return job.catch_up(deliver("order_lines", lines)).where("is_closed").count()

    april = datetime(2025, 4, 1)
    steps = [(1, JAN, False), (2, FEB, True), (3, april, False), (4, JAN, True)]
    assert [count_closed_after(*step) for step in steps] == [0, 0, 2, 2]


def test_top_series_recovers_from_crash(spark, odd, output, run_with_a_crash):
    job = run_with_a_crash(lambda: TopSeries(spark, output), "order_lines")
    assert_same_rows(job.read(), run_sql(updates.STREAM_TOP_SERIES_SQL, odd))


def test_product_return_removes_series_from_selection(spark, output, deliver):
    def stream_lines(*rows):
        timestamp = np.datetime64("2025-01-15T10:00").item()
        return deliver(
            "order_lines",
            make_arrow_table(
                "order_lines",
                [(n, p, "c", timestamp, timestamp, q) for n, p, q in rows],
            ),
        )

    job = TopSeries(spark, output, top_products=1, top_customers=1, min_history=1)
    assert_same_rows(
        job.catch_up(stream_lines((1, "a", 9.0), (2, "b", 5.0))),
        [("a", "c", 1, 1, 9.0, 1, True)],
    )
    assert_same_rows(
        job.catch_up(stream_lines((3, "a", -6.0), (1, "a", 9.0))),
        [("b", "c", 1, 1, 5.0, 1, True)],
    )


def test_top_series_reuses_cached_batch_aggregate_for_all_writes(
    spark, small, output, scanned
):
    TopSeries(spark, output).catch_up(stream_table(spark, small, "order_lines"))
    cached_aggregate_scan = [("InMemoryRelation", [*SERIES_KEYS, "month", "qty"])]
    assert scanned == dict.fromkeys(
        ["monthly_demand", "name_totals", "selection"], cached_aggregate_scan
    )


def test_top_series_prunes_booked_at_column(spark, small, output):
    lines = TopSeries(spark, output).prepare(read_table(spark, small, "order_lines"))
    assert "booked_at" not in executed_plan(lines)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            MonthlyDemand, updates.STREAM_MONTHLY_DEMAND_SQL, id="monthly_demand"
        ),
        pytest.param(MonthClose, updates.STREAM_MONTH_CLOSE_SQL, id="month_close"),
        pytest.param(TopSeries, updates.STREAM_TOP_SERIES_SQL, id="top_series"),
    ],
)
def test_result_matches_reference_sql_after_each_edge_case_batch(
    spark, tmp_path, output, deliver, job, sql
):
    cumulative_lines = []
    for lines in EDGE_CASE_BATCHES:
        cumulative_lines += lines
        pq.write_table(
            make_arrow_table("order_lines", cumulative_lines),
            tmp_path / "order_lines.parquet",
        )
        result = job(spark, output).catch_up(
            deliver("order_lines", make_arrow_table("order_lines", lines))
        )
        assert_same_rows(result, run_sql(sql, str(tmp_path)))


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        pytest.param(MonthClose, "months", updates.STREAM_MONTH_CLOSE_SQL, id="months"),
        pytest.param(
            MonthClose, "last_booked", updates.STREAM_MONTH_CLOSE_SQL, id="last_booked"
        ),
        pytest.param(TopSeries, "totals", updates.STREAM_TOP_SERIES_SQL, id="totals"),
        pytest.param(
            TopSeries, "selection", updates.STREAM_TOP_SERIES_SQL, id="selection"
        ),
    ],
)
def test_crash_between_table_writes_preserves_exactly_once_results(
    spark, tmp_path, output, deliver, job, table, sql
):
    first = EDGE_CASE_BATCHES[3]
    second = EDGE_CASE_BATCHES[1]
    failing_job = job(spark, output)
    getattr(failing_job, table)._write = mock.Mock(
        side_effect=OSError("crash between tables")
    )
    with pytest.raises(StreamingQueryException, match="crash between tables"):
        failing_job.catch_up(
            deliver("order_lines", make_arrow_table("order_lines", first))
        )
    result = job(spark, output).catch_up(
        deliver("order_lines", make_arrow_table("order_lines", second))
    )
    pq.write_table(
        make_arrow_table("order_lines", first + second),
        tmp_path / "order_lines.parquet",
    )
    assert_same_rows(result, run_sql(sql, str(tmp_path)))


def test_forecast_consumption_keeps_initial_plan_across_restarts(
    spark, odd, output, run_with_a_crash
):
    latest_run = get_latest_run(read_table(spark, odd, "forecast_archive"))
    plan = latest_run.select(
        *SERIES_KEYS, col("target_month").alias("month"), "forecast"
    ).distinct()
    plans = iter([plan])
    job = run_with_a_crash(
        lambda: ForecastConsumption(spark, output, next(plans, plan.limit(1))),
        "order_lines",
    )
    assert_same_rows(job.read(), run_sql(updates.STREAM_FORECAST_CONSUMPTION_SQL, odd))


def test_latest_revisions_recovers_from_crash(spark, odd, output, run_with_a_crash):
    job = run_with_a_crash(lambda: LatestRevisions(spark, output), "cell_revisions")
    assert_same_rows(job.read(), run_sql(updates.STREAM_CELL_REVISIONS_SQL, odd))
    quarantined = job.set_aside.read().toPandas()
    assert quarantined["revision_id"].is_unique and set(quarantined["reason"]) == {
        "missing_name",
        "bad_label",
    }


def test_history_panel_recovers_from_crash(spark, odd, output, run_with_a_crash):
    job = run_with_a_crash(lambda: HistoryPanel(spark, output), "history_files")
    quantities = defaultdict(float)
    received_times = defaultdict(list)
    for file in pq.read_table(f"{odd}/history_files.parquet").to_pylist():
        for cell, qty in slow_csv.panel([file["content"]]).items():
            quantities[cell] += qty
            received_times[cell].append(file["received_at"])
    expected = [
        (*cell, qty, len(received_times[cell]), max(received_times[cell]))
        for cell, qty in quantities.items()
    ]
    assert_same_rows(job.read(), expected)
    assert_same_rows(updates.stream_history_files(spark, odd), expected)


def test_history_panel_ingests_folder_and_quarantines_corrupt_file(
    spark, tmp_path, output
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = HistoryPanel(spark, output)
    # The middle file is corrupted on purpose.
    for i, cell in enumerate(["2", "s/d", "3"]):
        (input_dir / f"{i}.csv").write_text(
            f"Producto_Descripcion,Cliente_Descripcion,,23-Jan\np,c,,{cell}"
        )
        panel = job.catch_up(stream_folder(spark, str(input_dir)))
    assert_same_rows(panel.select("qty", "file_count"), [(5.0, 2)])
    assert_same_rows(
        job.quarantine.read().select("file_name", "reason"),
        [(str(input_dir / "1.csv"), "bad_number")],
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (MonthlyDemand, "order_lines"),
        (MonthClose, "order_lines"),
        (TopSeries, "order_lines"),
        (LatestRevisions, "cell_revisions"),
        (HistoryPanel, "history_files"),
    ],
)
def test_empty_source_directory_returns_no_rows(spark, tmp_path, output, job, table):
    (tmp_path / f"{table}.parquet").mkdir()
    assert (
        job(spark, output).catch_up(stream_table(spark, str(tmp_path), table)).isEmpty()
    )


def test_forecast_consumption_returns_plan_before_any_order_arrives(
    spark, tmp_path, output, deliver
):
    cell = ("p", "c", date(2025, 1, 1))
    timestamp = datetime(2025, 1, 15)
    plan = make_df(
        spark,
        "product_name string, customer_name string, month date, forecast double",
        [(*cell, 5.0)],
    )
    (tmp_path / "feed" / "order_lines.parquet").mkdir(parents=True)
    job = ForecastConsumption(spark, output, plan)
    order_stream = stream_table(spark, str(tmp_path / "feed"), "order_lines")
    job.start(order_stream).stop()
    for result in (job.read(), job.catch_up(order_stream)):
        assert_same_rows(result, [(*cell, 5.0, 0.0, 5.0, False)])
    orders = make_arrow_table("order_lines", [(1, "p", "c", timestamp, timestamp, 6.0)])
    assert_same_rows(
        job.catch_up(deliver("order_lines", orders)), [(*cell, 5.0, 6.0, 0.0, True)]
    )
