"""Time keys: strings such as ``2024031012`` (hour) or ``2024/03/10/12/05``
(landing folder) that name export batches.

Keys are read strictly as UTC wall-clock times: a key that is not a real
date in its layout gives NULL. The arithmetic runs on TIMESTAMP_NTZ values
built from the key's digits, so the result never depends on the session
time zone and a day is always 24 hours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts and the regular expression that captures their fields in order
# (year, month, day, hour, minute).
LAYOUTS = {
    "yyyyMMdd": r"^(\d{4})(\d{2})(\d{2})\z",
    "yyyyMMddHH": r"^(\d{4})(\d{2})(\d{2})(\d{2})\z",
    "yyyyMMddHHmm": r"^(\d{4})(\d{2})(\d{2})(\d{2})(\d{2})\z",
    "yyyy/MM/dd/HH/mm": r"^(\d{4})/(\d{2})/(\d{2})/(\d{2})/(\d{2})\z",
}

_FORMATS = {
    "yyyyMMdd": "%04d%02d%02d",
    "yyyyMMddHH": "%04d%02d%02d%02d",
    "yyyyMMddHHmm": "%04d%02d%02d%02d%02d",
    "yyyy/MM/dd/HH/mm": "%04d/%02d/%02d/%02d/%02d",
}


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def parse_key(key, layout: str) -> Column:
    """Parses a key into a TIMESTAMP_NTZ, or NULL if it is not a valid time."""
    key = _col(key)
    pattern = LAYOUTS[layout]
    n_fields = pattern.count("(")
    parts = [F.regexp_extract(key, pattern, i + 1) for i in range(n_fields)]
    ints = [F.when(p != "", p.cast("int")) for p in parts]
    while len(ints) < 5:
        ints.append(F.lit(0))
    ok = key.rlike(pattern)
    ts = F.try_make_timestamp_ntz(ints[0], ints[1], ints[2], ints[3], ints[4], F.lit(0))
    return F.when(ok, ts)


def format_key(ts, layout: str) -> Column:
    """Formats a TIMESTAMP_NTZ back into the layout."""
    ts = _col(ts)
    fields = [F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts)]
    fmt = _FORMATS[layout]
    used = fmt.count("%")
    return F.when(ts.isNotNull(), F.format_string(fmt, *fields[:used]))


def shift_key(key, layout: str, unit: str, amount: int) -> Column:
    """Moves a key by ``amount`` units (DAY, HOUR or MINUTE) in its layout."""
    ts = parse_key(key, layout)
    shifted = F.timestamp_add(unit, F.lit(amount), ts)
    return format_key(shifted, layout)


def hour_key_days_ago(key, days: int = 1) -> Column:
    return shift_key(key, "yyyyMMddHH", "DAY", -days)


def hour_key_hours_ago(key, hours: int = 120) -> Column:
    return shift_key(key, "yyyyMMddHH", "HOUR", -hours)


def minute_key_days_ago(key, days: int = 1) -> Column:
    return shift_key(key, "yyyyMMddHHmm", "DAY", -days)


def minute_path_shift(key, minutes: int = 15) -> Column:
    """Moves a landing-folder key forward by ``minutes`` (back if negative)."""
    return shift_key(key, "yyyy/MM/dd/HH/mm", "MINUTE", minutes)


def split_day_key(key) -> list[Column]:
    """Year, month and day-of-month strings of a ``yyyyMMdd`` key, unchecked."""
    key = _col(key)
    return [
        F.substring(key, 1, 4).alias("year"),
        F.substring(key, 5, 2).alias("month"),
        F.substring(key, 7, 2).alias("day_of_month"),
    ]


def key_epoch_seconds(key, layout: str = "yyyyMMddHH") -> Column:
    """Seconds from 1970-01-01 00:00 UTC to the start of a key (BIGINT)."""
    ntz = parse_key(key, layout)
    epoch = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return F.timestamp_diff("SECOND", epoch, ntz)


def hour_start_utc(key) -> Column:
    """The instant an hour key begins, read in UTC, as a TIMESTAMP."""
    return F.timestamp_seconds(key_epoch_seconds(key, "yyyyMMddHH"))
