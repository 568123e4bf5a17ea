"""Expressions for means, standard deviations, z-scores and ntile buckets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quantile sketch's rank error is at most the group size divided by this value.
SKETCH_ACCURACY = 10_000

# Below this ratio of variance to mean square, catastrophic cancellation loses too much precision.
_CONDITIONING_THRESHOLD = 1e-5


def population_stddev(value: str) -> Column:
    """Aggregate values into a population standard deviation, exactly 0 when all are equal.

    Ranking compares scores exactly, and the low-order bits of ``stddev_pop`` vary with
    partitioning. Sums and sums of squares of marks are exact, so they are used instead, unless
    the variance is very small relative to the mean square.
    """
    mean_square = f"avg({value} * {value})"
    variance = f"{mean_square} - avg({value}) * avg({value})"
    return F.expr(f"""CASE WHEN min({value}) = max({value}) THEN 0D
                 WHEN {variance} > {_CONDITIONING_THRESHOLD} * {mean_square} THEN sqrt({variance})
                 ELSE stddev_pop({value}) END""")


def weighted_mean(value: str, count: str) -> Column:
    """Aggregate values into a mean weighted by frequency ``count``, ignoring nulls."""
    return F.expr(
        f"sum({count} * {value}) / sum({count}) FILTER (WHERE {value} IS NOT NULL)"
    )


def weighted_stddev(value: str, count: str) -> Column:
    """Aggregate values into a :func:`population_stddev` weighted by frequency ``count``."""
    variance = (
        weighted_mean(f"pow({value}, 2)", count) - weighted_mean(value, count) ** 2
    )
    return F.when(F.expr(f"min({value}) = max({value})"), 0.0).otherwise(
        F.sqrt(F.abs(variance))
    )


def zscore(value: str, mean: str, stddev: str) -> Column:
    """Return the z-score of a value, or null if the standard deviation is zero."""
    return F.expr(f"try_divide({value} - {mean}, {stddev})")


def deterministic_mean(score: str) -> Column:
    """Aggregate z-scores into a mean that is independent of row order.

    Summing in fixed point ensures that groups with the same scores get the same mean and tie.
    """
    return F.expr(f"CAST(avg(CAST({score} AS decimal(28, 18))) AS double)")


def tile(row_number: str, size: str, num_buckets: int) -> Column:
    """Compute ``ntile(num_buckets)`` from a 1-based ``row_number`` in a group of ``size`` rows."""
    base_size = f"({size} div {num_buckets})"
    remainder = f"({size} % {num_buckets})"
    return F.expr(f"""CAST(1 + if({row_number} <= {remainder} * ({base_size} + 1),
                        ({row_number} - 1) div ({base_size} + 1),
                        ({row_number} - 1 - {remainder}) div {base_size}) AS int)""")
