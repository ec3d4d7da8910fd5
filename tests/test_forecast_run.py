"""Tests for the end-to-end forecasting jobs."""

import logging
from collections import defaultdict
from datetime import date
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from demandloom.cli import main
from demandloom.columns import SERIES_KEYS
from demandloom.models import Additive, PerSeries, Sarima, SeasonalNaive
from demandloom.plans.fingerprint import fingerprint
from demandloom.plans.forecast_run import run_forecast
from demandloom.plans.full_run import FullRun
from demandloom.queries import forecasts, panels, segments
from demandloom.queries.inputs import load_ensemble, load_matrix
from demandloom.settings import ForecastSettings
from demandloom.sources.forecast_csv import read_forecast_csv
from demandloom.sources.holidays import mexican_holidays
from demandloom.sources.order_sheet import sheet_matrix
from demandloom.sources.tables import read_table
from tests import slow_csv, slow_models
from tests.support import (
    SHEET_MONTHS,
    assert_same_rows,
    to_pandas_by_series,
    read_holidays,
    make_series_matrix,
    run_sql,
    load_sheet_totals_by_month,
)


def get_top_histories(panel_rows):
    """Return the months and quantities of each series with both a top-10 product and a top-5 customer."""
    totals = (defaultdict(float), defaultdict(float))
    series = defaultdict(dict)
    for product, customer, month, qty in sorted(panel_rows):
        totals[0][product] += qty
        totals[1][customer] += qty
        series[product, customer][month] = qty
    ranked_products, ranked_customers = (
        sorted(qty_by_name, key=lambda name: (-qty_by_name[name], name))
        for qty_by_name in totals
    )
    return {
        series_key: (
            np.array(list(history), dtype="datetime64[M]"),
            np.array(list(history.values())),
        )
        for series_key, history in series.items()
        if series_key[0] in ranked_products[:10]
        and series_key[1] in ranked_customers[:5]
    }


def assert_matches_independent_fits(result, histories, holidays):
    assert sorted(set(result.index)) == sorted(histories)
    relative_errors = []
    for series_key, (months, quantities) in histories.items():
        rows = result.loc[[series_key]]
        assert rows["month"].tolist() == (months[-1] + np.arange(1, 13)).tolist()
        assert rows["cluster_group"].nunique() == 1
        expected, failure_count = slow_models.reference_ensemble(
            months, quantities, holidays
        )
        assert (rows["failed_models"] == failure_count).all()
        relative_errors.append(
            np.abs(rows["forecast"] - expected).sum() / max(expected.sum(), 1e-9)
        )
    assert np.median(relative_errors) < 0.001
    assert set(result["cluster_group"]) == {0, 1, 2, 3}


def test_forecast_from_uploaded_files_matches_reference(spark, small):
    panel = slow_csv.panel(pd.read_parquet(f"{small}/history_files.parquet")["content"])
    histories = get_top_histories((*key, qty) for key, qty in panel.items())
    result = to_pandas_by_series(forecasts.demand_forecast(spark, small), "month")
    assert_matches_independent_fits(result, histories, read_holidays(small))


def test_forecast_from_order_lines_matches_reference(spark, odd):
    dense_panel = run_sql(panels.DENSE_PANEL_SQL, odd).drop_columns("is_filled")
    histories = get_top_histories(
        tuple(row.values()) for row in dense_panel.to_pylist()
    )
    result = to_pandas_by_series(
        forecasts.demand_forecast_from_lines(spark, odd), "month"
    )
    assert_matches_independent_fits(result, histories, read_holidays(odd))
    assert result["history_qty"].to_dict() == {
        key: quantities.sum() for key, (_, quantities) in histories.items()
    }


def test_forecast_with_cutoff_matches_reference(spark, odd):
    monthly_totals = load_sheet_totals_by_month(odd)
    panel_rows = (
        (*key, *month_qty)
        for key, row in monthly_totals.iterrows()
        for month_qty in zip(SHEET_MONTHS[:72].tolist(), row)
    )
    histories = {
        key: history
        for key, history in get_top_histories(panel_rows).items()
        if np.count_nonzero(history[1]) >= 12
    }
    result = to_pandas_by_series(
        forecasts.demand_forecast_with_cutoff(spark, odd), "month"
    )
    assert_matches_independent_fits(result, histories, read_holidays(odd))
    assert result["active_months"].to_dict() == {
        key: np.count_nonzero(q) for key, (_, q) in histories.items()
    }
    actual = result["actual"].to_numpy().reshape(-1, 12)
    assert np.array_equal(
        actual[:, :9], monthly_totals.loc[sorted(histories)].to_numpy()[:, 72:]
    )
    assert np.isnan(actual[:, 9:]).all()


def test_independent_product_and_customer_rankings_can_select_no_series(spark, output):
    panel = make_series_matrix(
        spark, {("A", "X"): [6], ("A", "Y"): [6], ("B", "Z"): [10]}
    ).panel()
    assert run_forecast(
        panel, output, ForecastSettings(top_products=1, top_customers=1)
    ).isEmpty()
    assert read_forecast_csv(spark, f"{output}/forecast_csv").isEmpty()


def test_reports_model_failures_and_previews_first_rows(spark, output, caplog):
    panel = make_series_matrix(spark, {("b", "X"): [9], ("a", "X"): [9]}).panel()
    with caplog.at_level(logging.INFO, "demandloom"):
        run_forecast(panel, output, ForecastSettings(top_products=1, horizon=6))
    expected = [(date(2019, month, 1), "a", "X", 3.0, None) for month in range(2, 8)]
    assert_same_rows(read_forecast_csv(spark, f"{output}/forecast_csv"), expected)
    failures_df = spark.read.parquet(f"{output}/model_failures")
    assert_same_rows(
        failures_df.drop("failure"), [("a", "X", "additive"), ("a", "X", "sarima")]
    )
    assert "Model sarima failed on 1 series (ValueError: needs 14 months" in caplog.text
    assert "2019-06-01 | a | X | 3.0" in caplog.text and "2019-07-01" not in caplog.text


def test_logs_fits_that_reach_step_limit(spark, output, caplog):
    panel = make_series_matrix(
        spark, np.random.default_rng(0).poisson(9, (2, 40))
    ).panel()
    run_forecast(
        panel,
        output,
        models={"a": Additive(max_steps=1), "b": Sarima(max_steps=1), "c": Sarima()},
    )
    assert [
        f"Model {name} reached its step limit on 2 series" in caplog.text
        for name in "abc"
    ] == [True, True, False]


def test_forecast_succeeds_when_history_is_too_long_to_cluster(spark, output):
    panel = make_series_matrix(
        spark, [[level] * 1300 for level in range(4)], first=date(1900, 1, 1)
    ).panel()
    forecast_df = run_forecast(
        panel,
        output,
        ForecastSettings(horizon=1),
        models={"naive": PerSeries(SeasonalNaive)},
    )
    assert_same_rows(
        forecast_df.select("forecast", "cluster_group"),
        [(float(level), None) for level in range(4)],
    )


def test_demand_forecast_stays_within_spark_job_limit(spark, small):
    sc = spark.sparkContext
    sc.setJobGroup("main job", "counted")
    try:
        forecasts.demand_forecast(spark, small)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("main job")) <= 35


def test_cli_runs_end_to_end_from_csv_to_charts(spark, tmp_path, output):
    lines = [
        "item,Cliente_Descripcion,,23-Jan,23-Feb,23-Mar",
        *(f"p{n},c{n},,{n},{n},{n}" for n in range(12)),
    ]
    (tmp_path / "history.csv").write_text("\n".join(lines))
    options = "--top-products all --top-customers all --horizon 2 --sarima-order 0,1,0 --sarima-seasonal-order 0,0,0,0"
    main(
        [
            "forecast",
            str(tmp_path / "history.csv"),
            output,
            "--product-header",
            "item",
            *options.split(),
        ]
    )
    saved_df = read_forecast_csv(spark, f"{output}/forecast_csv")
    expected = [
        (date(2023, month, 1), f"p{n}", f"c{n}", float(n))
        for n in range(12)
        for month in (4, 5)
    ]
    assert_same_rows(saved_df.drop("cluster_group"), expected)
    assert (
        to_pandas_by_series(saved_df)
        .sort_values("forecast")["cluster_group"]
        .is_monotonic_increasing
    )

    main(["audit", str(tmp_path / "history.csv"), f"{output}/audit"])
    assert_same_rows(
        spark.read.parquet(f"{output}/audit").select("record_count", "status"),
        [(12, "missing_key")],
    )

    main(
        [
            "load",
            str(tmp_path / "history.csv"),
            output,
            "--product-header",
            "item",
            "--max-months",
            "all",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{output}/account").select("panel_rows", "loaded_qty"),
        [(36, 198.0)],
    )

    main(["charts", f"{output}/forecast_csv", f"{output}/charts", "--count", "3"])
    assert set(to_pandas_by_series(spark.read.parquet(f"{output}/charts")).index) == {
        ("p0", "c0"),
        ("p1", "c1"),
        ("p10", "c10"),
    }


def test_cli_runs_queries_and_reports_missing_input(spark, small, output, capsys):
    main(["query", "run_counts", small, "--output", output])
    assert spark.read.parquet(output).count() == 1
    with pytest.raises(SystemExit):
        main(["forecast", f"{output}/nowhere", output])
    assert "No order history found" in capsys.readouterr().err


@pytest.mark.parametrize(
    "wrong",
    [
        {"horizon": 0},
        {"top_products": -1},
        {"sarima_order": (1, 1)},
        {"sarima_seasonal_order": (1, 0, 0, 1)},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        ForecastSettings(**wrong)


def test_rejects_order_sheet_with_missing_key_column(spark, small):
    with pytest.raises(ValueError, match="order sheet has no column customer_name"):
        sheet_matrix(read_table(spark, small, "order_sheet").drop("customer_name"))


def test_built_in_holidays_match_holiday_table(spark, small):
    holidays_df = (
        read_table(spark, small, "holiday_dates").where("country = 'MX'").distinct()
    )
    assert_same_rows(mexican_holidays(spark, 2018, 2030), holidays_df)


class TestFullRun:
    def test_resumed_run_matches_uninterrupted_run(self, spark, odd, output):
        resumed_df = forecasts.demand_forecast_all_series(spark, odd)
        uninterrupted_df = FullRun(
            load_matrix(spark, odd), load_ensemble(spark, odd), output, chunks=1
        ).finish()
        assert_same_rows(resumed_df, uninterrupted_df, tolerance=0)

        result = to_pandas_by_series(resumed_df, "month")
        assert (
            len(result) == 12 * len(load_sheet_totals_by_month(odd))
            and not result["failed_models"].any()
        )
        np.testing.assert_allclose(
            result["forecast"], result[["additive", "sarima", "forest"]].mean(axis=1)
        )
        sarima_yhat = to_pandas_by_series(
            forecasts.forecast_sarima(spark, odd), "month"
        )["yhat"]
        assert np.array_equal(result["sarima"], np.maximum(sarima_yhat, 0))
        clusters_df = resumed_df.select(*SERIES_KEYS, "cluster_group").distinct()
        assert_same_rows(
            clusters_df, segments.segment_series(spark, odd).drop("pc1", "pc2")
        )

    def test_restart_fits_only_pending_chunks(self, spark, output):
        fit_count = spark.sparkContext.accumulator(0)

        def counting_model_factory():
            fit_count.add(1)
            return SeasonalNaive()

        def make_run(series):
            return FullRun(
                make_series_matrix(spark, series),
                {"naive": PerSeries(counting_model_factory)},
                output,
                chunks=3,
            )

        series = [[qty] * 12 for qty in range(30)]
        make_run(series).fit(max_chunks=2)
        assert make_run(series).pending_chunks() == [2] and 0 < fit_count.value < 30
        # Simulate the partial output left by a crash while writing the last chunk.
        partial_chunk_dir = Path(output, "fitted", "000000003-batch-chunk2")
        partial_chunk_dir.mkdir()
        (partial_chunk_dir / "part-00000.parquet").write_text("half a file")

        result = to_pandas_by_series(make_run([[99] * 12]).finish())
        assert (
            fit_count.value == 30
            and result["forecast"].tolist() == np.repeat(range(30), 12).tolist()
        )
        assert (
            to_pandas_by_series(make_run(series).finish()).equals(result)
            and fit_count.value == 30
        )

    def test_resume_rejects_changed_settings(self, spark, output):
        matrix = make_series_matrix(spark, [[1] * 12])
        models = {"naive": PerSeries(SeasonalNaive)}
        FullRun(matrix, models, output, chunks=2).fit(max_chunks=0)
        with pytest.raises(ValueError, match="other months, models or settings"):
            FullRun(matrix, models, output, chunks=3).fit()

    @pytest.mark.parametrize(
        ("first", "other"),
        [
            (Sarima, lambda: Sarima(order=(0, 1, 1))),
            (
                lambda: Additive({"fair": [date(2019, 1, 1)]}),
                lambda: Additive({"fair": [date(2019, 2, 1)]}),
            ),
        ],
    )
    def test_resume_rejects_changed_model_parameters_or_holidays(
        self, spark, output, first, other
    ):
        matrix = make_series_matrix(spark, [[1] * 12])
        for _ in range(2):
            FullRun(matrix, {"model": first()}, output).fit(max_chunks=0)
        with pytest.raises(ValueError, match="other months, models or settings"):
            FullRun(matrix, {"model": other()}, output).fit()

    def test_fingerprint_distinguishes_custom_model_parameters(self):
        class WeightedModel:
            def __init__(self, weight):
                self.weights = np.full(5000, 1.0)
                self.weights[2500] = weight

        def make_model_variants(weight):
            return [
                WeightedModel(weight),
                PerSeries(partial(WeightedModel, weight)),
                PerSeries(lambda: WeightedModel(weight)),
            ]

        assert (
            len(
                {
                    fingerprint(model)
                    for weight in (1, 2, 1)
                    for model in make_model_variants(weight)
                }
            )
            == 6
        )
