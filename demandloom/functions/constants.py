"""Array literals for embedding small fitted models in a query, built in a single call regardless of length."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, Row
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import ArrayType, StructType


def double_array_literal(values: Iterable[float]) -> Column:
    return from_json(lit(json.dumps(list(values))), "array<double>")


def struct_array_literal(rows: Iterable[Row], schema: StructType) -> Column:
    return from_json(lit(json.dumps([row.asDict() for row in rows])), ArrayType(schema))
