"""Time column expressions: epoch seconds, ISO text and batch file names.

A batch file is named ``YYYY-MM-DDTHH-MM-SS-<count>.json`` after the UTC time
its collection run finished and the number of records it holds. The loader
reads the name back as a timestamp; the record count becomes the fraction of a
second, which is what stored ``last_updated`` and ``changed_at`` values show.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
BATCH_NAME_TIME = "yyyy-MM-dd'T'HH-mm-ss"



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_iso(seconds: Column | str) -> Column:
    """Epoch seconds as UTC ISO text with milliseconds; 0 or NULL give NULL."""
    s = _col(seconds).cast("double")
    millis = (s * 1000).try_cast("long")
    ts = F.timestamp_millis(millis)
    return F.when(s.isNotNull() & (s != 0), F.date_format(ts, ISO_MILLIS))


def iso_to_timestamp(text: Column | str) -> Column:
    """ISO-8601 text as an instant; NULL, '' or text without a full, valid date give NULL."""
    c = _col(text)
    return F.when(c.rlike(r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.try_to_timestamp(c))


def timestamp_to_iso(ts: Column | str) -> Column:
    """A timestamp as UTC ISO text with milliseconds and 'Z' (session zone UTC)."""
    return F.date_format(_col(ts), ISO_MILLIS)


def batch_timestamp(name: Column | str, whole_seconds: bool = False) -> Column:
    """Batch time recovered from a batch file name.

    The first 19 characters are a UTC time; the first three digits of the record
    count, padded right with zeros, are read as milliseconds (``-25`` gives
    .250, ``-39975`` gives .399). NULL when the name does not parse. Built from
    substrings and ``make_timestamp`` rather than a date pattern, since it runs
    once per record.
    """
    n = _col(name)
    shaped = n.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}-[0-9]{2}-[0-5][0-9]-[0-9]")

    def part(start: int, length: int) -> Column:
        return F.substring(n, start, length).cast("int")

    base = F.try_make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                part(18, 2), F.lit("UTC"))
    digits = F.regexp_extract(F.substring(n, 21, 3), "^[0-9]+", 0)
    millis = F.lit(0).cast("long") if whole_seconds else F.rpad(digits, 3, "0").cast("long")
    return F.when(shaped, F.timestamp_millis(F.unix_millis(base) + millis))


def batch_name(ts: Column | str, count: Column | str) -> Column:
    """Batch file name for a run finished at ``ts`` holding ``count`` records."""
    return F.concat(F.date_format(_col(ts), BATCH_NAME_TIME), F.lit("-"),
                    _col(count).cast("string"), F.lit(".json"))
