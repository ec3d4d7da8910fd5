"""Structured Streaming jobs that incrementally update stored tables."""

from demandloom.streaming.job import StreamJob
from demandloom.streaming.orders import (
    ForecastConsumption,
    MonthClose,
    MonthlyDemand,
    TopSeries,
)
from demandloom.streaming.uploads import HistoryPanel, LatestRevisions

__all__ = [
    "ForecastConsumption",
    "HistoryPanel",
    "LatestRevisions",
    "MonthClose",
    "MonthlyDemand",
    "StreamJob",
    "TopSeries",
]
