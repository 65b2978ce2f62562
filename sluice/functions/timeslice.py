"""Time arithmetic used by chunking, slicing and health checks, as Catalyst expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440


def minute_of_day(ts: Column) -> Column:
    return F.hour(ts) * 60 + F.minute(ts)


def slice_start_minute(ts: Column, minutes: int) -> Column:
    """First minute of the intraday slice holding `ts`; slices restart at midnight."""
    return F.floor(minute_of_day(ts) / F.lit(minutes)).cast("int") * F.lit(minutes)


def hhmm(minute: Column) -> Column:
    return F.format_string("%02d%02d", (minute / 60).cast("int"), minute % 60)


def slice_label(ts: Column, minutes: int) -> Column:
    """Label ``HHMM-HHMM`` of the half-open slice holding `ts`; the last slice ends at 2400."""
    lo = slice_start_minute(ts, minutes)
    hi = F.least(lo + F.lit(minutes), F.lit(MINUTES_PER_DAY))
    return F.concat_ws("-", hhmm(lo), hhmm(hi))


def whole_minutes(start: Column, end: Column) -> Column:
    """Whole minutes elapsed from `start` to `end`, rounded toward negative infinity."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(60_000_000)).cast("bigint")


def strptime_to_spark(fmt: str) -> str:
    """Translate a C ``strptime`` format into a Spark datetime pattern."""
    # strptime directive -> Spark pattern letters
    mapping = {
        "%Y": "yyyy", "%m": "MM", "%d": "dd", "%H": "HH", "%M": "mm",
        "%S": "ss", "%f": "SSSSSS", "%y": "yy", "%b": "MMM", "%j": "DDD",
    }
    out, i = [], 0
    while i < len(fmt):
        two = fmt[i:i + 2]
        if two in mapping:
            out.append(mapping[two])
            i += 2
        elif two == "%%":
            out.append("%")
            i += 2
        elif fmt[i] == "%":
            raise ValueError(f"unsupported strptime directive {two!r} in {fmt!r}")
        elif fmt[i].isalpha():
            out.append(f"'{fmt[i]}'")
            i += 1
        else:
            out.append(fmt[i])
            i += 1
    return "".join(out)


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A literal ``timestamp_ntz``, independent of the Python and session time zones."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("timestamp_ntz")
