"""Public holiday calendars with columns ``holiday_date, country, holiday_name``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    dayofmonth,
    lit,
    make_date,
    next_day,
    when,
)

from demandloom.runtime import collect_bounded

MAX_HOLIDAYS = 100_000


def mexican_holidays(
    spark: SparkSession, first_year: int = 1969, last_year: int = 2100
) -> DataFrame:
    """Generate Mexico's statutory holidays (Federal Labour Law, article 74) for runs without a holiday table."""
    year = col("id").cast("int")

    def fixed_date(month: int, day: int) -> Column:
        return make_date(year, lit(month), lit(day))

    def observed_date(month: int, day: int, week: int, since: int) -> Column:
        monday = date_add(
            next_day(date_sub(fixed_date(month, 1), 1), "Mon"), 7 * (week - 1)
        )
        return when(year >= since, monday).otherwise(fixed_date(month, day))

    rules = {
        "new_year": fixed_date(1, 1),
        "constitution": observed_date(2, 5, week=1, since=2006),
        "march_monday": observed_date(3, 21, week=3, since=2007),
        "labour": fixed_date(5, 1),
        "independence": fixed_date(9, 16),
        "revolution": observed_date(11, 20, week=3, since=2006),
        "government_change": when(
            year % 6 == 2024 % 6,
            when(year >= 2024, fixed_date(10, 1)).otherwise(fixed_date(12, 1)),
        ),
        "christmas": fixed_date(12, 25),
    }
    by_year_df = spark.range(first_year, last_year + 1, numPartitions=1).withColumns(
        rules
    )
    holidays_df = by_year_df.unpivot(
        [], list(rules), "holiday_name", "holiday_date"
    ).dropna()
    return holidays_df.select(
        "holiday_date", lit("MX").alias("country"), "holiday_name"
    )


def month_start_holidays(
    holidays_df: DataFrame, country: str | None
) -> dict[str, list[date]]:
    """Return a country's holiday dates that fall on the 1st of a month, keyed by holiday name.

    Monthly data is dated on the 1st, so no other holiday can match it. The result is empty if no country is given.
    """
    if not country:
        return {}
    filtered_df = holidays_df.filter(
        (col("country") == country) & (dayofmonth("holiday_date") == 1)
    )
    rows = collect_bounded(
        filtered_df.select("holiday_name", "holiday_date").distinct(),
        MAX_HOLIDAYS,
        "holidays",
    )
    dates_by_name: dict[str, list[date]] = {}
    for name, holiday_date in sorted(rows):
        dates_by_name.setdefault(name, []).append(holiday_date)
    return dates_by_name
