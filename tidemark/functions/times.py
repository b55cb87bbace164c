"""Time expressions on zone-less timestamps (``TIMESTAMP_NTZ``).

Feed times are UTC wall clocks written as ISO-8601 text ending in ``Z``.  They
are read as ``TIMESTAMP_NTZ`` so that no session time zone ever shifts them, and
all arithmetic below uses intervals on that type, which is zone-free.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as ``TIMESTAMP_NTZ``."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


# YYYY-MM-DDTHH:MM:SS, an optional fraction of 1 to 6 digits, then an upper-case Z.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"


def _seconds(text: str) -> Column:
    return F.expr(f"INTERVAL '{text}' SECOND")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str) -> Column:
    """Feed time text to ``TIMESTAMP_NTZ``; null unless it has the exact ``...Z`` form.

    A cast alone would silently drop an offset such as ``+02:00``; the pattern
    refuses it, as it refuses a lower-case ``z``, spaces or a missing ``Z``.
    Impossible dates (month 13, February 30) also give null.
    """
    t = _col(text)
    wall_clock = F.regexp_replace(t, "Z$", "")
    return F.when(t.rlike(EVENT_TIME_PATTERN), wall_clock.try_cast("timestamp_ntz"))


def round_time(time: Column | str, seconds: int = 1) -> Column:
    """Round to the nearest multiple of ``seconds``, exact halves to the even multiple.

    Multiples are counted from 1970-01-01 00:00:00.  The time is taken as exact
    integer microseconds since then; quotient and remainder decide the
    direction, and the difference (at most half the width) is added back as an
    interval.  Only zone-free arithmetic is used, so the session time zone,
    daylight-saving gaps included, cannot shift it.  With whole seconds,
    ``:00.5`` gives ``:00``, ``:01.5`` gives ``:02`` and ``:02.5`` gives ``:02``.
    """
    if seconds <= 0:
        raise ValueError("seconds must be positive")
    t = _col(time)
    if seconds == 1:
        # Whole seconds: half-to-even rounding of the exact decimal seconds is
        # the same rule and the cheaper expression.
        exact = (t - epoch_ntz()).cast("decimal(20,6)")
        shift = (F.bround(exact, 0) - exact).cast("decimal(18,6)")
        return t + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), shift)
    width = F.lit(seconds * 1_000_000).cast("bigint")
    micros = ((t - epoch_ntz()).cast("decimal(20,6)") * 1_000_000).cast("bigint")
    quotient = F.floor(micros / width).cast("bigint")
    twice_rest = (micros - quotient * width) * 2
    up = (twice_rest > width) | ((twice_rest == width) & (F.pmod(quotient, F.lit(2)) == 1))
    target = (quotient + F.when(up, 1).otherwise(0)) * width
    shift = ((target - micros).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return t + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), shift)


def round_to_second(time: Column | str) -> Column:
    """Round to the nearest whole second, exact halves to the even second."""
    return round_time(time, 1)


def seconds_since_epoch(time: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 (floored), as bigint, for bucketing."""
    t = _col(time)
    return F.floor((t - epoch_ntz()).cast("decimal(20,6)")).cast("bigint")


def floor_minute(time: Column | str) -> Column:
    """The start of the whole minute that contains a time, free of time zones like ``round_time``."""
    t = _col(time)
    over = F.pmod((t - epoch_ntz()).cast("decimal(20,6)"), F.lit(60).cast("decimal(20,6)"))
    return t - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), over.cast("decimal(18,6)"))


def minutes_since_epoch(time: Column | str) -> Column:
    """Whole minutes since 1970-01-01 00:00:00 (floored), as bigint."""
    return F.floor((_col(time) - epoch_ntz()).cast("decimal(20,6)") / 60).cast("bigint")
