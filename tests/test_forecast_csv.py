"""Tests for writing, reading and charting forecast files. All product and customer names are synthetic."""

import logging
import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from demandloom.plans.loading import load_charts, load_saved_forecasts, report_on_export
from demandloom.plans.publishing import publish_latest_run
from demandloom.queries import files
from demandloom.sources.forecast_csv import (
    parse_forecast_files,
    read_forecast_csv,
    write_forecast_csv,
)
from tests import slow_csv
from tests.odd_tables import EDGE_CASE_NAMES
from tests.support import (
    assert_same_rows,
    executed_plan,
    make_df,
    session_settings,
    make_uploads_df,
)

SCHEMA = "month date, product_name string, customer_name string, forecast double, cluster_group int"
HEADER = (
    "Fecha,Producto_Descripcion,Cliente_Descripcion,Pronostico_Demanda,Cluster_Grupo"
)
NAMES = [*EDGE_CASE_NAMES, '"', '""', '"a" b', '\\"', "a\rb", "a\n", "\ta\t", "null"]
ROWS = [
    (
        date(2025, 10 + step, 1),
        product,
        customer,
        [1 / 3, None, 1.5e20][step],
        [None, 0, 3][step],
    )
    for product, customer in zip(NAMES, NAMES[::-1])
    for step in range(3)
]


def read_saved_records(data_dir):
    """Yield the ID and records of each saved file, with every record normalized to five fields."""
    for row in pq.read_table(f"{data_dir}/forecast_files.parquet").to_pylist():
        _, *records = slow_csv.read_rows(row["content"])[1]
        yield row["file_id"], [(record + [""])[:5] for record in records]


def test_export_round_trips_and_is_standard_csv(spark, output, tmp_path):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_forecast_csv(make_df(spark, SCHEMA, ROWS), output)
    assert_same_rows(read_forecast_csv(spark, output), ROWS, tolerance=0)
    loaded_df = load_saved_forecasts(spark, output, str(tmp_path / "loaded"))
    assert_same_rows(loaded_df.drop("file_id", "record_no"), ROWS, tolerance=0)

    parts = [
        slow_csv.read_rows(part.read_bytes())[1]
        for part in sorted(Path(output).glob("part-*"))
    ]
    assert len(parts) > 1 and all(part[0] == HEADER.split(",") for part in parts)
    written_keys = [
        (product, customer, month)
        for part in parts
        for month, product, customer, _, _ in part[1:]
    ]
    assert written_keys == sorted(
        (product, customer, month.isoformat())
        for month, product, customer, _, _ in ROWS
    )


def test_export_overwrites_previous_export(spark, output):
    for rows in (ROWS, ROWS[:2], []):
        write_forecast_csv(make_df(spark, SCHEMA, rows), output)
        assert_same_rows(read_forecast_csv(spark, output), rows)


def test_export_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "budget.xlsx").write_text("precious")
    with pytest.raises(FileExistsError, match="budget.xlsx"):
        write_forecast_csv(make_df(spark, SCHEMA, ROWS), str(tmp_path))
    assert (tmp_path / "budget.xlsx").read_text() == "precious"


@pytest.mark.parametrize("read", [read_forecast_csv, load_charts, report_on_export])
def test_missing_results_error_includes_path(spark, output, read):
    with pytest.raises(FileNotFoundError, match=f"forecast.* found at {output}"):
        read(spark, output)


@pytest.mark.parametrize(
    ("members", "expected"),
    [
        ([-3.0, 6.0, 9.0], 5.0),
        (["failed", 6.0, 9.0], 5.0),
        (["failed"] * 3, 0.0),
        ([float("nan"), 6.0, 9.0], None),
    ],
)
def test_publish_clips_negatives_before_averaging_and_treats_failures_as_zero(
    spark, output, members, expected
):
    run_date = date(2025, 6, 1)
    rows = [
        (
            run_date,
            "p",
            "c",
            run_date,
            f"model{i}",
            *((99.0, yhat) if yhat == "failed" else (yhat, None)),
        )
        for i, yhat in enumerate(members)
    ]
    published_df = publish_latest_run(
        make_df(spark, "member_forecasts", rows),
        make_df(spark, "segment_labels", []),
        output,
    )
    assert_same_rows(published_df, [(run_date, "p", "c", expected, None)])


def test_loaded_files_match_reference_csv_parser(spark, medium, caplog):
    expected = [
        (
            file_id,
            record_no,
            date.fromisoformat(month),
            *names,
            float(qty) if qty else None,
            int(cluster) if cluster else None,
        )
        for file_id, records in read_saved_records(medium)
        for record_no, (month, *names, qty, cluster) in enumerate(records)
    ]
    with caplog.at_level(logging.INFO, "demandloom"):
        assert_same_rows(files.read_forecast_files(spark, medium), expected)
    assert f"Loaded {len(expected)} forecast records" in caplog.text


def test_chart_data_matches_reference_implementation(spark, medium):
    expected = []
    for file_id, records in read_saved_records(medium):
        charts_by_series = {}
        for record_no, (month, product, customer, qty, cluster) in enumerate(records):
            title = f"{product}\nCliente: {customer} (Cluster {cluster or 'N/A'})"
            chart_name = (
                "_".join(["Grafica", str(record_no), *product[:10].strip().split(" ")])
                + ".png"
            )
            chart_no, *labels = charts_by_series.setdefault(
                (product, customer), (len(charts_by_series) + 1, title, chart_name)
            )
            if chart_no <= 5:
                point = date.fromisoformat(month), float(qty) if qty else None
                expected.append(
                    (file_id, record_no, chart_no, product, customer, *point, *labels)
                )
    assert_same_rows(files.chart_data(spark, medium), expected)


def test_charts_are_selected_by_record_order_not_volume(spark):
    product = "\N{NO-BREAK SPACE}\N{NUT AND BOLT} bolt M\t8"
    content = f"{HEADER}\n2025-01-01,{product},X,1,2.0\n2025-01-01,A,X,999,\n2025-02-01,{product},X,,3\n".encode()
    charts_df = load_charts(
        spark, make_uploads_df(spark, [content, HEADER.encode()]), charts=1
    )
    labels = (
        f"{product}\nCliente: X (Cluster 2)",
        "Grafica_0_\N{NUT AND BOLT}_bolt_M.png",
    )
    expected = [(0, 1.0, *labels), (2, None, *labels)]
    assert_same_rows(
        charts_df.select("record_no", "forecast", "title", "chart_name"), expected
    )


def test_export_report_is_identical_for_single_and_multiple_part_files(
    spark, output, caplog
):
    reports = []
    for single_file, expected_part_count in ((True, 1), (False, 4)):
        with session_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            write_forecast_csv(make_df(spark, SCHEMA, ROWS), output, single_file)
        part_files = list(Path(output).glob("part-*"))
        assert len(part_files) == expected_part_count
        with caplog.at_level(logging.INFO, "demandloom"):
            reports.append(
                report_on_export(
                    spark, str(part_files[0]) if single_file else output
                ).toArrow()
            )
    assert_same_rows(*reports, tolerance=0)
    assert f"Loaded {len(ROWS)} forecast records" in caplog.text

    numbered_rows = [
        (record_no, *row)
        for record_no, row in enumerate(
            sorted(ROWS, key=lambda row: (*row[1:3], row[0]))
        )
    ]
    assert_same_rows(
        reports[0].drop_columns(["chart_no", "title", "chart_name"]),
        numbered_rows,
        tolerance=0,
    )
    report = reports[0].sort_by("record_no")
    assert report["chart_no"].to_pylist() == [
        record_no // 3 + 1 if record_no < 15 else None for record_no in range(len(ROWS))
    ]
    assert len(report["chart_name"].drop_null().unique()) == 5


def test_saved_files_are_parsed_without_python_udfs_or_shuffle(spark):
    plan = executed_plan(
        parse_forecast_files(
            make_uploads_df(spark, [f"{HEADER}\n2025-01-01,A,X,1,2".encode()])
        )
    )
    assert not re.search("Python|Arrow|Exchange", plan)


def test_missing_required_column_error_includes_file_and_column(spark):
    with pytest.raises(
        SparkRuntimeException, match="0.csv has no column Cliente_Descripcion"
    ):
        parse_forecast_files(
            make_uploads_df(spark, [b"Fecha,Producto_Descripcion\n2025-01-01,A"])
        ).collect()
