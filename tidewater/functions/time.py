"""Time bucketing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_time(ts: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the Unix epoch (UTC).

    Works on epoch microseconds, so the result is the same whatever
    ``spark.sql.session.timeZone`` says.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    step = F.lit(int(seconds) * 1_000_000)
    micros = F.unix_micros(col.cast("timestamp"))
    return F.timestamp_micros(micros - F.pmod(micros, step))
