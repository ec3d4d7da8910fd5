"""Month parsing and arithmetic. A month is always represented by the date of its first day."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    datediff,
    expr,
    find_in_set,
    get,
    lit,
    lower,
    make_date,
    quarter,
    rint,
    substring,
    to_date,
    trunc,
    when,
)

# Labels look like 23-Jan: a two-digit year and a case-insensitive English month abbreviation.
MONTH_ABBREVIATIONS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
MONTH_LABEL_PATTERN = rf"(?i)\A[0-9]{{2}}-({MONTH_ABBREVIATIONS.replace(',', '|')})\z"
TWO_DIGIT_YEAR_PIVOT = 69
LABEL_YEAR_RANGE = range(1900 + TWO_DIGIT_YEAR_PIVOT, 2000 + TWO_DIGIT_YEAR_PIVOT)

# Upper bound on the number of distinct months, since dates range from year 1 to 9999.
MAX_MONTHS = 12 * 9999
DAYS_PER_MONTH = 365.2425 / 12


def parse_month_label(label: Column) -> Column:
    """Parse a label like ``23-Jan``, or return null if invalid. Years 69 to 99 map to 19xx; whitespace is not trimmed."""
    year = substring(label, 1, 2).try_cast("int")
    century = when(year >= TWO_DIGIT_YEAR_PIVOT, 1900).otherwise(2000)
    month = find_in_set(lower(substring(label, 4, 3)), lit(MONTH_ABBREVIATIONS))
    return when(
        label.rlike(MONTH_LABEL_PATTERN), make_date(century + year, month, lit(1))
    )


def month_label(month: date) -> str:
    """Format ``month`` as a label. The inverse of :func:`parse_month_label`."""
    if month.year not in LABEL_YEAR_RANGE:
        raise ValueError(f"A two-digit year cannot stand for {month.year}")
    return f"{month.year % 100:02d}-{MONTH_ABBREVIATIONS.split(',')[month.month - 1].title()}"


def truncate_to_month(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(timestamp), "month")


def months_between_inclusive(start: Column | str, end: Column | str) -> Column:
    """Count the months from ``start`` to ``end`` inclusive, so equal months give 1."""
    # Month lengths vary little, so dividing by the average length and rounding is exact.
    return rint(datediff(end, start) / DAYS_PER_MONTH).cast("int") + 1


def calendar_features(month: Column | str) -> dict[str, Column]:
    """Return ``year``, ``month_of_year`` and ``quarter`` expressions for use with ``withColumns``."""
    return {
        "year": F.year(month),
        "month_of_year": F.month(month),
        "quarter": quarter(month),
    }


def month_array_literal(months: Iterable[date]) -> Column:
    """Build an ``array<date>`` literal."""
    return expr(
        "array({})".format(", ".join(f"DATE '{month}'" for month in months))
    ).cast("array<date>")


def month_index(month: Column, months: Sequence[date]) -> Column:
    """Return the 0-based index of ``month`` in the ascending ``months``, or null. Uses a lookup table, not a search."""
    if not months:
        return lit(None).cast("int")
    index_by_month = {m: str(index) for index, m in enumerate(months)}
    lookup_sql = ", ".join(
        index_by_month.get(m, "NULL") for m in month_range(months[0], months[-1])
    )
    return get(
        expr(f"array({lookup_sql})"),
        months_between_inclusive(lit(months[0]), month) - 1,
    )


def shift_month(month: date, offset: int) -> date:
    year, index = divmod(month.year * 12 + month.month - 1 + offset, 12)
    return date(year, index + 1, 1)


def month_range(start: date, end: date, step: int = 1) -> list[date]:
    """Return every ``step``-th month from ``start`` to ``end`` inclusive."""
    span = (end.year - start.year) * 12 + end.month - start.month
    return [shift_month(start, offset) for offset in range(0, span + 1, step)]
