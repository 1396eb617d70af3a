"""Event time of the request logs.

ISO-8601 text with a ``Z`` or ``+hh:mm`` offset is read as an instant and shown as
wall-clock time of a zone. The computation stays in ``timestamp_ntz`` arithmetic, so
it does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake import defaults

_ISO = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)\s*(Z|[+-]\d{2}(:?\d{2})?)?$"


def local_event_time(iso_text: Column | str, zone: str = defaults.LOCAL_TIME_ZONE) -> Column:
    """Wall-clock time in ``zone`` of an ISO-8601 instant; unparseable text gives NULL.

    Text without an offset is taken as UTC.
    """
    t = F.trim(F.col(iso_text) if isinstance(iso_text, str) else iso_text)
    ok = t.rlike(_ISO)
    day = F.regexp_extract(t, _ISO, 1)
    clock = F.regexp_extract(t, _ISO, 2)
    offset = F.regexp_extract(t, _ISO, 5)
    utc_wall = F.concat(day, F.lit(" "), clock).try_cast("timestamp_ntz")
    sign = F.when(offset.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    digits = F.regexp_replace(offset, r"[^0-9]", "")
    hours = F.when(F.length(digits) >= 2, F.substring(digits, 1, 2).cast("int")).otherwise(F.lit(0))
    minutes = F.when(F.length(digits) == 4, F.substring(digits, 3, 2).cast("int")).otherwise(F.lit(0))
    shift = F.make_dt_interval(F.lit(0), F.lit(0), sign * (hours * 60 + minutes), F.lit(0))
    utc = utc_wall - shift
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
    return F.when(ok, local)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from one wall-clock time to another, whatever the session's time zone; negative if ``end`` is earlier."""
    start, end = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    gap = end - start
    days, hours, minutes, seconds = (F.extract(F.lit(unit), gap) for unit in ("DAY", "HOUR", "MINUTE", "SECOND"))
    whole = (days.cast("bigint") * 24 + hours) * 60 + minutes
    return whole * 60_000_000 + (seconds * 1_000_000).cast("bigint")
