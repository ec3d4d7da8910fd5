"""Key columns that identify a series. Product and customer names are always matched exactly."""

from pyspark.sql import Column
from pyspark.sql.functions import col

PRODUCT = "product_name"
CUSTOMER = "customer_name"
SERIES_KEYS = [PRODUCT, CUSTOMER]

# Maps the dimension names used in reports to their key columns.
DIMENSIONS = {"product": PRODUCT, "customer": CUSTOMER}


def has_series_keys() -> Column:
    """Return a condition that is true when both series keys are non-null."""
    return col(PRODUCT).isNotNull() & col(CUSTOMER).isNotNull()
