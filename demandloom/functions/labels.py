"""Display labels for series, and name normalization."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    pandas_udf,
    regexp_replace,
    substring,
    translate,
    trim,
)

# Formats for labels, chart titles and chart file names.
NO_CLUSTER_LABEL = "N/A"
SHORT_LABEL_FORMAT = "%s... - %s..."
SHORT_NAME_LENGTH = 20
CHART_TITLE_FORMAT = "%s\nCliente: %s (Cluster %s)"
CHART_FILE_FORMAT = "Grafica_%d_%s.png"
CHART_NAME_LENGTH = 10

_TRIM_PATTERN = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


def cluster_label(cluster: Column) -> Column:
    """Return the cluster id as a string, or ``N/A`` if it is null."""
    return coalesce(cluster.cast("string"), lit(NO_CLUSTER_LABEL))


def short_label(product: Column | str, customer: Column | str) -> Column:
    """Build a compact label from the truncated product and customer names."""
    return format_string(
        SHORT_LABEL_FORMAT,
        *(substring(name, 1, SHORT_NAME_LENGTH) for name in (product, customer)),
    )


def chart_title(
    product: Column | str, customer: Column | str, cluster: Column
) -> Column:
    return format_string(CHART_TITLE_FORMAT, product, customer, cluster_label(cluster))


def chart_file_name(record_no: Column | str, product: Column | str) -> Column:
    """Build a chart file name. The series' first record number makes it unique within a forecast file."""
    stem = regexp_replace(substring(product, 1, CHART_NAME_LENGTH), _TRIM_PATTERN, "")
    return format_string(CHART_FILE_FORMAT, record_no, translate(stem, " ", "_"))


def normalize_name(name: Column | str) -> Column:
    """Normalize a name to lowercase Unicode NFC, trimming and collapsing spaces. Accents are preserved."""

    # Spark has no built-in function for Unicode normalization.
    @pandas_udf("string")
    def to_lowercase_nfc(names: pd.Series) -> pd.Series:
        return names.map(
            lambda text: unicodedata.normalize("NFC", text).lower(), na_action="ignore"
        )

    return trim(regexp_replace(to_lowercase_nfc(name), " +", " "))
