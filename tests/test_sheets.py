"""Tests for the CSV sink: cell formatting, file names, row order, file splitting and restarts."""

import re
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from meritflow.functions.cells import format_plain_number

BY_ID = {"columns": ["id"], "order": ["id"]}


def test_formats_numbers_in_shortest_decimal_notation(spark):
    literals = [
        "65",
        "66.5",
        "-0.25",
        "0",
        "100",
        "0.0001",
        "-0.000015",
        "20000000",
        "123456789.5",
    ]
    numbers_df = spark.range(1).select(
        F.explode(F.lit([*map(float, literals), -0.0, 1e21])).alias("n")
    )
    formatted = [
        row[0] for row in numbers_df.select(format_plain_number("n")).collect()
    ]
    assert formatted == [*literals, "0", "1" + "0" * 21]


def test_formats_extreme_values_without_precision_loss(spark):
    extremes = {
        "double": ["4.9E-324", "-2.2250738585072014E-308", "1.7976931348623157E308"],
        "float": ["1.4E-45", "-1.5E-4", "3.4028235E38"],
    }
    for data_type, literals in extremes.items():
        numbers_df = spark.range(1).select(
            F.explode(F.lit(literals).cast(f"array<{data_type}>")).alias("n")
        )
        formatted = [
            row[0] for row in numbers_df.select(format_plain_number("n")).collect()
        ]
        assert formatted == [f"{Decimal(literal):f}" for literal in literals]
