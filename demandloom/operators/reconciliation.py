"""Least-squares reconciliation of series forecasts with product-level and customer-level plans."""

from __future__ import annotations

import math
import sys
from functools import reduce

from numpy.polynomial import Chebyshev, Polynomial
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, expr, get, lit, sqrt, zeroifnull

from demandloom.columns import CUSTOMER, SERIES_KEYS, PRODUCT
from demandloom.functions.months import MAX_MONTHS, month_index
from demandloom.operators.matrix import SeriesMatrix
from demandloom.operators.published import without_copies
from demandloom.operators.skew import SkewedKey
from demandloom.runtime import collect_bounded, materialize, persisted

# Each Gauss-Seidel sweep multiplies the remaining error by a matrix with eigenvalues in this range.
SWEEP_EIGENVALUE_BOUNDS = (0.0, 0.25)
# With Chebyshev acceleration, each additional sweep reduces the error by this factor.
CONVERGENCE_RATE = 7 - 4 * math.sqrt(3)


def reconcile_with_last_year(run: DataFrame, matrix: SeriesMatrix) -> DataFrame:
    """Reconcile a published run's non-null forecasts, using the demand from 12 months earlier as the plan."""
    forecasts = run.filter(col("forecast").isNotNull()).select(
        *SERIES_KEYS, col("target_month").alias("month"), "forecast"
    )
    plan = zeroifnull(matrix.qty_in(add_months("month", -12)))
    with_plan = (
        without_copies(forecasts)
        .join(matrix.for_join(), SERIES_KEYS, "left")
        .select(*forecasts.columns, plan.alias("plan"))
    )
    return reconcile(with_plan).drop("plan")


def reconcile(df: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """Add a ``reconciled`` column to rows keyed by series and ``month`` that have a ``forecast`` and a ``plan``.

    A product's or customer's plan for a month is the sum over its rows. The result minimises the squared
    forecast changes plus, for each product and customer, its squared deviation from plan divided by its row count.

    At the optimum each row gets one adjustment for its product and one for its customer, each equal to
    half the mean residual left after applying the other dimension's adjustments. Gauss-Seidel sweeps alternate
    between the two dimensions, and the number needed to converge within ``tolerance`` is known in advance.
    """
    residual = col("forecast") - col("plan")
    df = materialize(df)
    residual_norms = dict(
        collect_bounded(
            df.groupBy("month").agg(sqrt(F.sum(residual**2))), MAX_MONTHS, "months"
        )
    )
    months = sorted(residual_norms)
    result = df.withColumn("reconciled", col("forecast"))
    if not months:
        return result

    # Pivot to one row per series so that all months are solved at once.
    pivot_sql = ", ".join(
        f"max(if(month = DATE '{month}', forecast - plan, NULL))" for month in months
    )
    residuals = materialize(
        df.groupBy(SERIES_KEYS).agg(expr(f"array({pivot_sql})").alias("gaps"))
    )
    skewed_keys = {
        PRODUCT: SkewedKey(residuals, PRODUCT, CUSTOMER),
        CUSTOMER: SkewedKey(residuals, CUSTOMER, PRODUCT),
    }
    adjusted = col("reconciled") - get("shifts", month_index(col("month"), months))
    for key, adjustments in _solve_adjustments(
        residuals,
        len(months),
        skewed_keys,
        _chebyshev_weights(max(residual_norms.values()), tolerance),
    ).items():
        result = (
            skewed_keys[key]
            .join(result, adjustments)
            .withColumn("reconciled", adjusted)
            .drop("shifts")
        )
    return result.select(*df.columns, "reconciled")


def _solve_adjustments(
    residuals: DataFrame,
    month_count: int,
    skewed_keys: dict[str, SkewedKey],
    weights: list[float],
) -> dict[str, DataFrame]:
    """Solve for the adjustments (``shifts``) by product and by customer.

    The series are partitioned once per join key, so each sweep only shuffles the adjustments.
    """

    def build_monthly_array(template: str) -> Column:
        return expr(
            f"array({', '.join(template.format(i) for i in range(month_count))})"
        ).alias("shifts")

    def solve_step(
        adjustments: DataFrame, fixed_key: str, target_key: str
    ) -> DataFrame:
        joined = skewed_keys[fixed_key].join(
            residuals_by_key[fixed_key], adjustments.hint("shuffle_hash")
        )
        return joined.groupBy(target_key).agg(
            build_monthly_array("avg(gaps[{0}] - shifts[{0}]) / 2")
        )

    with persisted(
        *(
            skewed_key.partition(residuals, residuals.rdd.getNumPartitions())
            for skewed_key in skewed_keys.values()
        )
    ) as partitioned_dfs:
        residuals_by_key = dict(zip(skewed_keys, partitioned_dfs))
        # The initial guess is exact for a series that shares neither its product nor its customer.
        iterates = [
            materialize(
                residuals_by_key[CUSTOMER]
                .groupBy(CUSTOMER)
                .agg(build_monthly_array("avg(gaps[{0}]) / 3"))
            )
        ]
        while len(iterates) < len(weights):
            iterates.append(
                materialize(
                    solve_step(
                        solve_step(iterates[-1], CUSTOMER, PRODUCT), PRODUCT, CUSTOMER
                    )
                )
            )
        weighted = reduce(
            DataFrame.union,
            (df.withColumn("weight", lit(w)) for df, w in zip(iterates, weights)),
        )
        customer_adjustments = materialize(
            weighted.groupBy(CUSTOMER).agg(
                build_monthly_array("sum(weight * shifts[{0}])")
            )
        )
        return {
            PRODUCT: materialize(solve_step(customer_adjustments, CUSTOMER, PRODUCT)),
            CUSTOMER: customer_adjustments,
        }


def _chebyshev_weights(residual_norm: float, tolerance: float) -> list[float]:
    """Return the Chebyshev acceleration weights for the initial guess and the result of each sweep.

    Using only the last iterate would reduce the error by a factor of 4 per sweep. The weighted
    combination reduces it by a factor of 14, which halves the number of sweeps.
    """
    target_reduction = max(
        tolerance / max(2 * residual_norm, tolerance), sys.float_info.epsilon
    )
    sweep_count = math.ceil(math.log(target_reduction, CONVERGENCE_RATE))
    polynomial = Chebyshev.basis(sweep_count, SWEEP_EIGENVALUE_BOUNDS).convert(
        kind=Polynomial
    )
    return (polynomial.coef / polynomial(1)).tolist()
