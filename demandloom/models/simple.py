"""Simple fit-and-predict models for histories without gaps. They also serve as examples for custom models."""

from __future__ import annotations

import numpy as np

from demandloom.models.base import require_min_months


class SeasonalNaive:
    """Repeats the value from 12 months earlier."""

    def fit(self, months: np.ndarray, quantities: np.ndarray) -> None:
        require_min_months(len(months), 12)
        self.last_year = quantities[-12:]

    def predict(self, future: np.ndarray) -> np.ndarray:
        return self.last_year[np.arange(len(future)) % 12]


class LinearTrend:
    """Extrapolates a least-squares line fitted against the month index."""

    def fit(self, months: np.ndarray, quantities: np.ndarray) -> None:
        require_min_months(len(months), 2)
        offsets = np.arange(len(months)) - (len(months) - 1) / 2
        self.slope = offsets @ quantities / (offsets @ offsets)
        self.level = quantities.mean() + self.slope * offsets[-1]

    def predict(self, future: np.ndarray) -> np.ndarray:
        return self.level + self.slope * np.arange(1, len(future) + 1)


class SeasonalDifference:
    """Repeats last year's month-over-month changes, starting from the latest value."""

    def fit(self, months: np.ndarray, quantities: np.ndarray) -> None:
        require_min_months(len(months), 14)
        self.latest, self.changes = quantities[-1], np.diff(quantities[-13:])

    def predict(self, future: np.ndarray) -> np.ndarray:
        return self.latest + np.cumsum(self.changes[np.arange(len(future)) % 12])
