"""Interval arithmetic on timestamps, aligned to the Unix epoch.

Batch jobs use integer microsecond arithmetic (one projection, no ``Expand``);
streaming jobs that need watermark tracking use ``F.window`` instead.  Both give
the same interval ends.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {
    "s": 1, "sec": 1, "second": 1, "seconds": 1,
    "m": 60, "min": 60, "minute": 60, "minutes": 60,
    "h": 3600, "hour": 3600, "hours": 3600,
    "d": 86400, "day": 86400, "days": 86400,
}


def seconds_of(duration: int | float | str) -> int:
    """Whole seconds of a duration given as a number or text like ``"10 seconds"``."""
    if isinstance(duration, (int, float)):
        secs = duration
    else:
        m = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]+)\s*", duration)
        if not m or m.group(2).lower() not in _UNITS:
            raise ValueError(f"unsupported duration: {duration!r}")
        secs = int(m.group(1)) * _UNITS[m.group(2).lower()]
    if secs <= 0 or int(secs) != secs:
        raise ValueError(f"duration must be a positive whole number of seconds: {duration!r}")
    return int(secs)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _offset_us(offset: int | str, step_us: int) -> int:
    if not offset:
        return 0
    off = seconds_of(offset) * 1_000_000
    return off % step_us


def interval_end(ts: str | Column, duration: int | str, offset: int | str = 0) -> Column:
    """End of the interval of the given length that holds ``ts``.

    Intervals are aligned to the Unix epoch, shifted by ``offset`` (like the
    ``startTime`` of ``window``).  A row with ``ts`` in ``[end - duration, end)``
    gets ``end``.
    """
    us = seconds_of(duration) * 1_000_000
    off = _offset_us(offset, us)
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros - F.lit(off), F.lit(us)) + F.lit(us))


def window_ends(ts: str | Column, length: int | str, slide: int | str,
                offset: int | str = 0) -> Column:
    """Array of the ends of every sliding window that holds ``ts``.

    Windows are ``length`` long and end at every multiple of ``slide`` since
    the epoch (shifted by ``offset``); the window ending at ``e`` holds
    ``[e - length, e)``, so the ends are the slide points in ``(ts, ts + length]``.  The array has
    ``ceil(length / slide)`` slots built from plain arithmetic (no lambda, so
    it stays inside generated code); when ``length`` is not a multiple of
    ``slide`` the last slot is null for rows that lie in one window fewer.
    """
    length_us = seconds_of(length) * 1_000_000
    slide_us = seconds_of(slide) * 1_000_000
    if length_us < slide_us:
        raise ValueError("window length must not be shorter than its slide")
    off = _offset_us(offset, slide_us)
    micros = F.unix_micros(_col(ts))
    first = micros - F.pmod(micros - F.lit(off), F.lit(slide_us)) + F.lit(slide_us)
    slots = -(-length_us // slide_us)
    ends = []
    for k in range(slots):
        end = first + F.lit(k * slide_us)
        if (k + 1) * slide_us > length_us:
            ends.append(F.when(end <= micros + F.lit(length_us), F.timestamp_micros(end)))
        else:
            ends.append(F.timestamp_micros(end))
    return F.array(*ends)
