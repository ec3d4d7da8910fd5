"""Configuration for a forecasting run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

# Defaults shared by jobs and queries. HORIZON and MIN_HISTORY are in months.
TOP_PRODUCTS = 10
TOP_CUSTOMERS = 5
HORIZON = 12
MIN_HISTORY = 12
TRAINING_CUTOFF = date(2025, 1, 1)
HOLIDAY_COUNTRY = "MX"
SEED = 42
CHARTS = 5
# Bound ARIMA coefficients away from the unit root so that first-order forecasts do not diverge.
SARIMA_COEFFICIENT_LIMIT = 0.98


@dataclass(frozen=True)
class ForecastSettings:
    """Series selection, forecast horizon and model parameters for a run.

    ``None`` disables the corresponding option: top-N filter, cutoff, holidays or ARIMA coefficient limit.
    ``min_history`` is the minimum number of non-zero training months required to forecast a series.
    ``single_file`` exports the forecast as one CSV file, regardless of size.
    """

    top_products: int | None = TOP_PRODUCTS
    top_customers: int | None = TOP_CUSTOMERS
    horizon: int = HORIZON
    cutoff: date | None = None
    min_history: int = 0
    holiday_country: str | None = HOLIDAY_COUNTRY
    changepoint_scale: float = 0.05
    sarima_order: tuple[int, int, int] = (1, 1, 1)
    sarima_seasonal_order: tuple[int, int, int, int] = (1, 1, 1, 12)
    sarima_limit: float | None = SARIMA_COEFFICIENT_LIMIT
    trees: int = 100
    max_depth: int = 8
    components: int = 2
    clusters: int = 4
    seed: int = SEED
    single_file: bool = False

    def __post_init__(self) -> None:
        # Fail fast: an invalid model setting would otherwise surface only as failed fits and all-zero forecasts.
        for name in (
            "horizon",
            "changepoint_scale",
            "trees",
            "max_depth",
            "components",
            "clusters",
        ):
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")
        for name in (
            "top_products",
            "top_customers",
            "min_history",
            "sarima_limit",
            "seed",
        ):
            if (getattr(self, name) or 0) < 0:
                raise ValueError(f"{name} must not be negative")
        if len(self.sarima_order) != 3 or min(self.sarima_order) < 0:
            raise ValueError("sarima_order must be three counts: p, d, q")
        seasonal = self.sarima_seasonal_order
        if (
            len(seasonal) != 4
            or min(seasonal) < 0
            or (any(seasonal[:3]) and seasonal[3] < 2)
        ):
            raise ValueError(
                "sarima_seasonal_order must be three counts and a period of at least 2"
            )
