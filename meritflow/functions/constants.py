"""Embed small Python values in a query plan as literals."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def constant(value: object, ddl: str) -> Column:
    """Convert a nested list or dict to a single literal of type ``ddl``.

    Catalyst constant-folds the parsing, and generated code references the value instead of
    inlining it, so plans that differ only in these constants share their compiled code.
    """
    return F.from_json(F.lit(json.dumps(value, default=str)), ddl, {"mode": "FAILFAST"})


def lookup(key: str, mapping: Mapping[str, object], value_ddl: str) -> Column:
    """Look up string column ``key`` in ``mapping``, returning null if there is no match."""
    return F.try_element_at(
        constant(dict(mapping), f"map<string, {value_ddl}>"), F.expr(key)
    )


def constant_table(spark: SparkSession, rows: Sequence[Mapping], ddl: str) -> DataFrame:
    """Create a small DataFrame that can be read without a Python worker."""
    values = constant(list(rows), f"array<struct<{ddl}>>")
    # Filter out the seed row for empty input so Catalyst can detect the empty relation.
    return (
        spark.range(1, numPartitions=1)
        .filter(F.lit(bool(rows)))
        .select(F.inline(values))
    )
