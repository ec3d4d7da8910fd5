"""Tests for reading wide CSV history files. All files are synthetic, and many are deliberately malformed."""

import csv
import io
import logging
import re
from datetime import date, datetime
from unittest import mock

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from demandloom.functions.months import month_range, parse_month_label
from demandloom.plans.loading import export_history, load_and_reconcile, load_panel
from demandloom.queries import files
from demandloom.runtime import default_partition_count
from demandloom.sources import csv_records, folders, history_csv
from demandloom.sources.csv_folder import read_files, stream_folder
from demandloom.sources.history_csv import HistoryLayout, HistoryUploads, audit_files
from demandloom.sources.tables import stream_table
from demandloom.streaming import HistoryPanel
from tests import slow_csv
from tests.support import assert_same_rows, executed_plan, make_df, make_uploads_df

HEADER = "Producto_Descripcion,Cliente_Descripcion,Extra"
DIRTY_CSV = f"""{HEADER},23-Jan,23-Feb,23-Mar,23-Abr,23-May,Total
Piñón,Almacén Norte,x,10,,5,7,1,23
Piñón,Almacén Norte,y,2,3,NA,7,-4,8

Piñón,Bodega Sur,x
"Tuerca, 1/2",Bodega Sur,x,4,4,4.5,9,4.5,26
,Bodega Sur,x,100,100,100,100,100,500
"""
EXPECTED_DIRTY_PANEL = [
    (*names, date(2023, month, 1), float(qty))
    for names, quantities in {
        ("Piñón", "Almacén Norte"): (12, 3, 5, -3),
        ("Piñón", "Bodega Sur"): (0, 0, 0, 0),
        ("Tuerca, 1/2", "Bodega Sur"): (4, 4, 4.5, 4.5),
    }.items()
    for month, qty in zip((1, 2, 3, 5), quantities)
]


def assert_matches_reference_parser(files_df, contents):
    """Assert that Spark matches the reference parser. ``contents`` maps each file id in ``files_df`` to its bytes."""
    parsed = {
        file_id: slow_csv.ReferenceHistoryFile(content)
        for file_id, content in contents.items()
    }
    assert_same_rows(
        audit_files(files_df).drop("file_name"),
        [(key, *ref.audit()) for key, ref in parsed.items()],
    )
    uploads = HistoryUploads(files_df)
    assert_same_rows(
        uploads.cells(),
        [(key, *cell) for key in parsed for cell in parsed[key].cells()],
    )
    assert_same_rows(
        uploads.account().drop("file_name"),
        [(key, *ref.account()) for key, ref in parsed.items()],
    )


def assert_single_shuffle_by_name(num_partitions, df):
    """Assert that the plan shuffles by name once, into ``num_partitions`` partitions, with no map-side aggregation."""
    _, *shuffles, scan = re.split(
        r"Exchange hashpartitioning\(.*product_name.*, (\d+)\)", executed_plan(df)
    )
    assert shuffles == [str(num_partitions)]
    assert "Aggregate" not in scan


def test_parses_month_labels(spark):
    valid = {
        "23-Jan": (2023, 1),
        "23-JAN": (2023, 1),
        "68-dec": (2068, 12),
        "69-Jan": (1969, 1),
        "00-Feb": (2000, 2),
    }
    invalid = [
        "23-Ene",
        "23-January",
        "23-Jan.1",
        "3-Jan",
        "Jan-23",
        " 23-Jan",
        "23-Jan\n",
        "",
        None,
    ]
    invalid += [
        "2\N{ARABIC-INDIC DIGIT THREE}-Jan",
        "23-\N{LATIN SMALL LETTER LONG S}ep",
    ]
    expected = [(label, date(*month, 1)) for label, month in valid.items()] + [
        (label, None) for label in invalid
    ]
    labels_df = make_df(spark, "label string", [row[:1] for row in expected])
    assert_same_rows(
        labels_df.withColumn("month", parse_month_label(col("label"))), expected
    )


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig", "latin-1"])
def test_loads_dirty_file_in_each_encoding(spark, output, encoding):
    assert_same_rows(
        load_panel(spark, make_uploads_df(spark, [DIRTY_CSV.encode(encoding)]), output),
        EXPECTED_DIRTY_PANEL,
    )


def test_quarantines_only_invalid_files_with_reason(spark, output):
    invalid_files = {
        b"": ("empty", None),
        b"\xef\xbb\xbf\r\n\n": ("empty", None),
        b"Producto_Descripcion,Cliente,Extra,23-Jan\na,b,c,x,y": ("missing_key", None),
        f"{HEADER},23-Jan\na,b,c,x\na,b,c,1,".encode(): ("long_record", None),
        f'{HEADER},Note,23-Jan,23-Feb\na,b,c,?,1,2\n,,,,3,"1,200"\na,b,c,,s/d'.encode(): (
            "bad_number",
            "1,200",
        ),
    }
    assert_same_rows(
        load_panel(
            spark, make_uploads_df(spark, [*invalid_files, DIRTY_CSV.encode()]), output
        ),
        EXPECTED_DIRTY_PANEL,
    )
    quarantine_df = spark.read.parquet(f"{output}/quarantine").select(
        "content", "reason", "bad_value"
    )
    assert_same_rows(
        quarantine_df, [(content, *reason) for content, reason in invalid_files.items()]
    )


def test_ignores_duplicate_headers_and_columns_past_81_month_limit(
    spark, output, caplog
):
    labels = ["23-Jan", "23-JAN", "23-Jan", *["x"] * 77, "23-Feb", "23-Mar"]
    content = f"{HEADER},{','.join(labels)}\na,b,c,1,2,4{',?' * 77},8,16".encode()
    expected = [("a", "b", date(2023, 1, 1), 3.0), ("a", "b", date(2023, 2, 1), 8.0)]
    assert_same_rows(
        load_panel(spark, make_uploads_df(spark, [content]), output), expected
    )
    assert "Ignored the months after the first 81 in 1 history files" in caplog.text


def test_loads_custom_layout(spark, output):
    layout = HistoryLayout("item", "buyer", first_month_position=2, max_months=1)
    panel_df = load_panel(
        spark,
        make_uploads_df(spark, [b"buyer,item,95-Jan,95-Feb\nb,a,1,2"]),
        output,
        layout,
    )
    assert_same_rows(panel_df, [("a", "b", date(1995, 1, 1), 1.0)])


@st.composite
def csv_files(draw):
    names = st.text('aé ,"\\\r\n#', max_size=4) | st.sampled_from(["NA", "None"])
    cells = st.sampled_from(
        ["1", "-2.5", " +.5e1 ", "7.", "", "n/a"] * 12
        + [" ", "1d", "Infinity", "1\n", "."]
    )
    labels = draw(
        st.lists(
            st.sampled_from(["23-Jan", "23-JAN", "23-Feb", "23-Abr", ""]), max_size=5
        )
    )
    header = draw(st.permutations(HEADER.split(","))) + labels
    record = st.tuples(
        st.lists(names, min_size=3, max_size=3), st.lists(cells, max_size=len(labels))
    )
    buffer = io.StringIO()
    writer = csv.writer(
        buffer, quoting=draw(st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    )
    writer.writerows(
        [
            header,
            *(keys + values for keys, values in draw(st.lists(record, max_size=5))),
        ]
    )
    trailing_text = draw(st.text('1,"\n', max_size=6))
    return (buffer.getvalue() + trailing_text).encode(
        draw(st.sampled_from(["utf-8", "utf-8-sig", "latin-1"]))
    )


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(contents=st.lists(csv_files(), min_size=25, max_size=25))
def test_generated_files_match_reference_parser(spark, contents):
    # Split files into two-record chunks and repartition the chunks of files above the median size.
    with mock.patch.multiple(
        csv_records,
        MAX_UNSPREAD_BYTES=sorted(map(len, contents))[12],
        RECORDS_PER_CHUNK=2,
    ):
        assert_matches_reference_parser(
            make_uploads_df(spark, contents), dict(enumerate(contents))
        )


def test_large_file_is_distributed_across_all_partitions(spark):
    content = (
        f"{HEADER},23-Jan\n".encode()
        + f"p,c,{'x' * 50},1\n".encode() * 100_000
        + b"\xf1,c,,1"
    )
    files_df = make_uploads_df(spark, [content])
    chunks_df = csv_records.read_chunks(files_df)
    assert chunks_df.select(
        spark_partition_id()
    ).distinct().count() == default_partition_count(spark)
    assert_same_rows(
        HistoryUploads(files_df).panel().select("product_name", "qty"),
        [("p", 100_000.0), ("ñ", 1.0)],
    )


class TestManyCells:
    """With 1,200 cells and 100 cells per task, twelve tasks each write one part file of the panel."""

    PANEL = [
        (f"p{number}", "c", date(2023, month, 1), 3.0 * month)
        for number in range(200)
        for month in (1, 2)
    ]

    @pytest.fixture
    def histories(self, spark, monkeypatch):
        monkeypatch.setattr(history_csv, "CELLS_PER_TASK", 100)
        records = "".join(f"p{number},c,,1,2\n" for number in range(200))
        return make_uploads_df(
            spark, [f"{HEADER},23-Jan,23-Feb\n{records}".encode()] * 3
        )

    def test_stream_aggregates_in_bounded_partitions(
        self, spark, histories, tmp_path, output
    ):
        histories.write.parquet(f"{tmp_path}/history_files.parquet")
        panel_df = HistoryPanel(spark, output).catch_up(
            stream_table(spark, str(tmp_path), "history_files")
        )
        assert_same_rows(
            panel_df.drop("last_received"), [(*cell, 3) for cell in self.PANEL]
        )
        assert len(panel_df.inputFiles()) == 12

    def test_load_and_reconcile_aggregates_in_bounded_partitions(
        self, spark, histories, output
    ):
        reconciliation_df = load_and_reconcile(spark, histories, output)
        assert_same_rows(
            reconciliation_df.select("panel_rows", "loaded_qty"), [(400, 600.0)] * 3
        )
        assert len(spark.read.parquet(f"{output}/panel").inputFiles()) == 12

    def test_load_panel_aggregates_in_bounded_partitions(
        self, spark, histories, output
    ):
        panel_df = load_panel(spark, histories, output)
        assert_same_rows(panel_df, self.PANEL)
        assert len(panel_df.inputFiles()) == 12

    def test_panel_has_no_aggregation_before_shuffle(self, histories):
        assert_single_shuffle_by_name(12, HistoryUploads(histories).panel())

    def test_reconciliation_partitions_scale_with_record_count(
        self, histories, monkeypatch
    ):
        monkeypatch.setattr(history_csv, "RECORDS_PER_TASK", 60)
        assert_single_shuffle_by_name(10, HistoryUploads(histories).account())


class TestDominantSeries:
    """Skewed input at 100 cells per task: one series has 900 cells in three files with two layouts, another has six."""

    @pytest.fixture
    def loaded(self, spark, monkeypatch):
        monkeypatch.setattr(history_csv, "CELLS_PER_TASK", 100)
        hot_records = "large,c,,1,2,4\n" * 100
        contents = [
            f"{HEADER},23-Jan,23-JAN,23-Feb\n{hot_records}small,c,,1,2\nsmall,c,,8\n",
            f"{HEADER},23-Jan,23-JAN,23-Feb\n{hot_records}{hot_records.replace('large', '')}",
            f"{HEADER},23-Feb,23-Mar,23-Apr\n{hot_records}",
            f"{HEADER},Total,Other,23-Abr\n{hot_records}",
            f"{HEADER},23-Jan\n{hot_records}",
        ]
        rows = [
            (day, f"{day}.csv", datetime(2025, 10, day), text.encode())
            for day, text in enumerate(contents, 1)
        ]
        return HistoryUploads(make_df(spark, "history_files", rows))

    def test_panel_counts_each_file_once(self, loaded):
        cells = [
            ("large", 1, 600, 2, 2),
            ("large", 2, 900, 3, 3),
            ("large", 3, 200, 1, 3),
            ("large", 4, 400, 1, 3),
        ]
        cells += [("small", 1, 11, 1, 1), ("small", 2, 0, 1, 1)]
        expected = [
            (name, "c", date(2023, month, 1), *measures)
            for name, month, *measures in cells
        ]
        assert_same_rows(
            loaded.panel().withColumn("last_received", F.day("last_received")), expected
        )
        assert (
            "partial_sum"
            in executed_plan(loaded.panel()).partition("REPARTITION_BY_NUM")[2]
        )

    def test_reconciliation_counts_each_product_customer_pair_once(self, loaded):
        expected = [
            (1, "ok", 4, 711.0, 0.0, 0.0, 0.0),
            (2, "ok", 2, 700.0, 700.0, 0.0, 0.0),
            (3, "ok", 3, 700.0, 0.0, 0.0, 0.0),
            (4, "ok", 0, 0.0, 0.0, 0.0, 700.0),
            (5, "long_record", *[None] * 5),
        ]
        assert_same_rows(loaded.account().drop("file_name"), expected)
        assert (
            "partial_sum"
            in executed_plan(loaded.account()).partition("REPARTITION_BY_NUM")[2]
        )


def test_parses_very_long_fields_and_records(spark):
    name = '"' + 'a""\n' * 30_000 + '"'
    contents = [
        f"{HEADER},23-Jan\n{name},b,c,1".encode(),
        (HEADER + ',"x"' * 30_000).encode(),
    ]
    assert_matches_reference_parser(
        make_uploads_df(spark, contents), dict(enumerate(contents))
    )


def test_file_queries_match_reference_parser(spark, medium):
    contents = {
        row["file_id"]: row["content"]
        for row in pq.read_table(f"{medium}/history_files.parquet").to_pylist()
    }
    parsed = {
        file_id: slow_csv.ReferenceHistoryFile(content)
        for file_id, content in contents.items()
    }
    assert_same_rows(
        files.history_file_audit(spark, medium),
        [(key, *ref.audit()) for key, ref in parsed.items()],
    )
    cells = [(key, *cell) for key, ref in parsed.items() for cell in ref.cells()]
    assert_same_rows(files.unpivot_history(spark, medium), cells)
    expected_panel = [
        (*cell, qty) for cell, qty in slow_csv.panel(contents.values()).items()
    ]
    assert_same_rows(files.prepare_demand(spark, medium), expected_panel)
    assert_same_rows(
        files.named_history_load(spark, medium),
        [(key, *ref.account()) for key, ref in parsed.items()],
    )


def test_small_files_are_parsed_in_scan_stage(spark, tmp_path):
    make_uploads_df(spark, [DIRTY_CSV.encode()] * 8).write.parquet(
        str(tmp_path / "history_files.parquet")
    )
    plan = executed_plan(files.history_file_audit(spark, str(tmp_path)))
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow", plan)


def test_reconciliation_covers_all_quantities(spark, output):
    header = (
        "a,b,Producto_Descripcion,23-Jan,Cliente_Descripcion,23-JAN,23-Jan,23-Feb,Total"
    )
    content = f"{header}\n9,9,p,1,500,2,4,8,16\n,,p,-0.5,500,,x,x\n,,NA,32,500,,64,128".encode()
    files_df = make_uploads_df(spark, [content, HEADER.encode(), b""])
    reconciliation_df = load_and_reconcile(
        spark, files_df, output, HistoryLayout(max_months=4)
    )
    expected = [
        (0, "ok", 1, 2.5, 32.0, 136.0, 84.0),
        (1, "ok", 0, *[0.0] * 4),
        (2, "empty", *[None] * 5),
    ]
    assert_same_rows(reconciliation_df.drop("file_name"), expected)
    assert_same_rows(
        spark.read.parquet(f"{output}/panel"), [("p", "500", date(2023, 1, 1), 2.5)]
    )


def test_export_round_trips_90_months_and_returns_rejected_rows(spark, output, caplog):
    valid_rows = [
        ("p", 'a "c"\n', month, 1.0)
        for month in month_range(date(2018, 1, 1), date(2025, 6, 1))
    ]
    rejected_rows = [
        ("NA", "c", date(2020, 1, 1), 2.0),
        ("p", "", date(2020, 1, 1), 4.0),
        ("p", "c", date(1900, 1, 1), 8.0),
    ]
    lines_df = make_df(
        spark,
        "product_name string, customer_name string, month date, qty double",
        valid_rows + rejected_rows,
    )
    assert_same_rows(export_history(lines_df, output).drop("reason"), rejected_rows)
    assert "Set aside 2 cells with 6 units (name_reads_as_missing)" in caplog.text
    assert_same_rows(
        load_panel(
            spark, f"{output}/history_csv", output, HistoryLayout(max_months=None)
        ),
        valid_rows,
    )


class TestFolders:
    def test_handles_nested_empty_and_unusually_named_files(
        self, spark, tmp_path, output, caplog
    ):
        folder = tmp_path / "in"
        (folder / "north").mkdir(parents=True)
        (folder / "north" / "pedidos 100% a+b.CSV").write_bytes(
            DIRTY_CSV.encode("latin-1")
        )
        (folder / "no bytes.csv").write_bytes(b"")
        (folder / "notes.txt").write_text("not a history")
        (folder / "north" / "_draft.csv").write_text(DIRTY_CSV)
        with caplog.at_level(logging.INFO, "demandloom"):
            assert_same_rows(
                load_panel(spark, str(folder), output), EXPECTED_DIRTY_PANEL
            )
        assert re.search("Skipped 2 files .*north/_draft.csv, .*notes.txt", caplog.text)
        assert "Stored 12 panel rows" in caplog.text
        quarantine_df = spark.read.parquet(f"{output}/quarantine").select(
            "file_name", "reason"
        )
        assert_same_rows(quarantine_df, [(str(folder / "no bytes.csv"), "empty")])

    def test_reload_overwrites_previous_output(self, spark, tmp_path, output):
        load_panel(
            spark,
            make_uploads_df(spark, [f"{HEADER},19-Jan\nold,old,,1".encode(), b""]),
            output,
        )
        (tmp_path / "one.csv").write_bytes(DIRTY_CSV.encode())
        assert_same_rows(
            load_panel(spark, str(tmp_path / "one.csv"), output), EXPECTED_DIRTY_PANEL
        )
        assert spark.read.parquet(f"{output}/quarantine").isEmpty()

    def test_explicit_paths_load_regardless_of_file_name(self, spark, tmp_path, output):
        contents = dict.fromkeys(
            ["h.txt", "plain", "_draft.csv", ".hidden", "a[1]{x}* 5%.csv"], DIRTY_CSV
        ) | {"_none": ""}
        for name, content in contents.items():
            (tmp_path / name).write_bytes(content.encode())
        reconciliation_df = load_and_reconcile(
            spark, [str(tmp_path / name) for name in [*contents, "h.txt"]], output
        )
        expected = [
            (str(tmp_path / name), 34.0 if content else None)
            for name, content in contents.items()
        ]
        assert_same_rows(reconciliation_df.select("file_name", "loaded_qty"), expected)
        assert_same_rows(
            spark.read.parquet(f"{output}/quarantine").select("file_name"),
            [(str(tmp_path / "_none"),)],
        )

    def test_missing_or_overlapping_inputs_raise_before_overwriting_output(
        self, spark, tmp_path, output
    ):
        valid_path = tmp_path / "all" / "one.csv"
        folder = tmp_path / "all" / "other"
        folder.mkdir(parents=True)
        for path in (valid_path, folder / "one.txt"):
            path.write_bytes(DIRTY_CSV.encode())
        load_panel(spark, str(valid_path), output)
        for paths in (
            str(tmp_path / "nowhere"),
            [str(valid_path), str(tmp_path / "nowhere")],
            str(folder),
            [],
        ):
            with pytest.raises(
                FileNotFoundError,
                match="No order history (found at .*(nowhere|other)|was named)",
            ):
                load_panel(spark, paths, output)
        with pytest.raises(ValueError, match="would count twice"):
            load_panel(spark, [str(valid_path), str(valid_path.parent)], output)
        assert_same_rows(spark.read.parquet(f"{output}/panel"), EXPECTED_DIRTY_PANEL)

    def test_raises_on_file_names_spark_would_skip(self, spark, tmp_path, monkeypatch):
        (tmp_path / "Históricos.csv").write_bytes(DIRTY_CSV.encode())
        monkeypatch.setattr(folders, "_file_name_encoding", lambda _: "US-ASCII")
        with pytest.raises(ValueError, match="cannot see .*Históricos.csv"):
            read_files(spark, str(tmp_path))

    @pytest.mark.parametrize(("unspread_bytes", "chunk"), [(2**20, 1024), (1000, 7)])
    def test_parsing_is_consistent_across_sources_and_chunk_sizes(
        self, spark, tmp_path, output, unspread_bytes, chunk
    ):
        body = "".join(
            f'"p{n % 7}\r\n\n""é""",c{n},,{n}\r\n' + "\r\n" * (n % 50 == 0)
            for n in range(1500)
        )
        valid_csv = f"{HEADER},23-Jan\r\n{body}"
        inch_mark_record = 'Tubo 1/2" acero,c,,1\n'
        contents_by_name = {
            "sound.csv": f"\r\n{valid_csv}".encode("utf-8-sig"),
            "latin_at_the_end.csv": valid_csv.encode() + b"\xf1,c,,1",
            "bad_at_the_end.csv": f"{valid_csv}a,b,,s/d".encode(),
            "one_inch_mark.csv": f"{HEADER},23-Jan\n{inch_mark_record}{body}".encode(),
            "two_inch_marks.csv": f"{HEADER},23-Jan\n{inch_mark_record}{body}{inch_mark_record}".encode(),
            "inch_mark_in_the_header.csv": f'{HEADER} 3",23-Jan\n{body}'.encode(),
            "small.csv": DIRTY_CSV.encode(),
        }
        folder = tmp_path / "in"
        folder.mkdir()
        for name, content in contents_by_name.items():
            (folder / name).write_bytes(content)
        expected_panel = [
            (*cell, qty)
            for cell, qty in slow_csv.panel(contents_by_name.values()).items()
        ]
        assert ('Tubo 1/2" acero', "c", date(2023, 1, 1), 3.0) in expected_panel
        expected_quarantine = [(contents_by_name["bad_at_the_end.csv"], "bad_number")]

        with mock.patch.multiple(
            csv_records, MAX_UNSPREAD_BYTES=unspread_bytes, RECORDS_PER_CHUNK=chunk
        ):
            files_df = read_files(spark, str(folder))
            names = files_df.select("file_id", "file_name").collect()
            assert_matches_reference_parser(
                files_df,
                {
                    file_id: contents_by_name[name.rpartition("/")[2]]
                    for file_id, name in names
                },
            )
            for source in (
                str(folder),
                make_uploads_df(spark, list(contents_by_name.values())),
            ):
                assert_same_rows(load_panel(spark, source, output), expected_panel)
                assert_same_rows(
                    spark.read.parquet(f"{output}/quarantine").select(
                        "content", "reason"
                    ),
                    expected_quarantine,
                )
            job = HistoryPanel(spark, str(tmp_path / "stream"))
            assert_same_rows(
                job.catch_up(stream_folder(spark, str(folder))).drop(
                    "file_count", "last_received"
                ),
                expected_panel,
            )
            assert_same_rows(
                job.quarantine.read().select("content", "reason"), expected_quarantine
            )
