"""Time-zone-independent arithmetic on local timestamps.

``date_trunc`` and ``unix_timestamp`` convert through the session time zone, which shifts timestamps
near daylight saving time (DST) transitions. These expressions never use a time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_start(ts: str) -> Column:
    """Truncate timestamp ``ts`` to the hour."""
    parts = ", ".join(f"{part}({ts})" for part in ("year", "month", "day", "hour"))
    return F.expr(f"make_timestamp_ntz({parts}, 0, 0)")


def period_number(ts: str, minutes: int) -> Column:
    """Return the index of the tumbling window of length ``minutes`` that contains ``ts``."""
    epoch_minute = (
        f"unix_date(CAST({ts} AS date)) * 1440L + hour({ts}) * 60 + minute({ts})"
    )
    return F.expr(f"floor(({epoch_minute}) / {minutes})")
