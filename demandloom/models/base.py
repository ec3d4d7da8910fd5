"""The forecasting model interface and an adapter for fit/predict estimators."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np


class Outcome(NamedTuple):
    """A block's predictions, with failure messages and iteration-limit flags given per series or for the whole block."""

    yhat: np.ndarray
    failure: np.ndarray | str | None = None
    stopped: np.ndarray | bool = False


class Model(Protocol):
    """Independently forecasts each series in a block of series that cover the same months.

    To report diagnostics, a model can also implement ``outcome``, which takes the same arguments and returns
    an :class:`Outcome`.
    """

    def forecast(
        self, months: np.ndarray, quantities: np.ndarray, future: np.ndarray
    ) -> np.ndarray:
        """Return one row of predictions per row of ``quantities``, or raise if the fit fails.

        ``months`` and ``future`` are ascending ``datetime64[M]`` arrays.
        """


class Estimator(Protocol):
    """A single-series model with a fit/predict interface."""

    def fit(self, months: np.ndarray, quantities: np.ndarray) -> object: ...

    def predict(self, future: np.ndarray) -> np.ndarray: ...


@dataclass(frozen=True)
class PerSeries:
    """Adapts an :class:`Estimator` class to the :class:`Model` interface, creating a new instance for each series."""

    factory: Callable[[], Estimator]

    def forecast(
        self, months: np.ndarray, quantities: np.ndarray, future: np.ndarray
    ) -> np.ndarray:
        predictions = []
        for history in quantities:
            estimator = self.factory()
            estimator.fit(months.copy(), history.copy())
            predictions.append(estimator.predict(future.copy()))
        return np.array(predictions, dtype=float)

    def outcome(
        self, months: np.ndarray, quantities: np.ndarray, future: np.ndarray
    ) -> Outcome:
        """Fit each series exactly once, recording failures per series."""
        yhat = np.zeros((len(quantities), len(future)))
        failures = np.full(len(quantities), None)
        for row, history in enumerate(quantities):
            try:
                yhat[row] = self.forecast(months, history[None], future).reshape(
                    len(future)
                )
            except Exception as error:
                failures[row] = format_failure_message(error)
        return Outcome(yhat, failures)


def format_failure_message(error: Exception) -> str:
    """Format an exception for the failure report.

    ``MemoryError`` is an executor problem rather than a model failure, so it is re-raised for Spark to retry the task.
    """
    if isinstance(error, MemoryError):
        raise error
    return f"{type(error).__name__}: {error}"


def rowwise_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute ``rows @ matrix`` one row at a time.

    In a single matrix product, the floating-point summation order depends on the row's position.
    Multiplying row by row gives bitwise-identical results regardless of which block a series is in.
    """
    return (np.ascontiguousarray(rows)[:, None, :] @ matrix)[:, 0, :]


def require_min_months(num_months: int, min_months: int) -> None:
    """Raise ``ValueError`` if the history is too short. The message appears in the failure report."""
    if num_months < min_months:
        raise ValueError(f"needs {min_months} months of history, found {num_months}")
