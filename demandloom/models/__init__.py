"""The arithmetic that a task runs on its block of series. ``operators.forecasting`` distributes it."""

from demandloom.models.additive import Additive
from demandloom.models.base import Estimator, Model, Outcome, PerSeries
from demandloom.models.forest import Forest
from demandloom.models.sarima import Sarima
from demandloom.models.sarima_likelihood import LikelihoodSarima
from demandloom.models.simple import LinearTrend, SeasonalDifference, SeasonalNaive

__all__ = [
    "Additive",
    "Estimator",
    "Forest",
    "LikelihoodSarima",
    "LinearTrend",
    "Model",
    "Outcome",
    "PerSeries",
    "Sarima",
    "SeasonalDifference",
    "SeasonalNaive",
]
