"""Column expressions that turn raw event fields into typed attribution roles.

Everything here is a plain ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation and composes with any projection.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label given to touches whose channel is missing, so that they still sort and
# group like any other channel.
UNKNOWN_CHANNEL = "(unknown)"

# Accepted text forms of an event time: "yyyy-MM-dd HH:mm:ss",
# "yyyy-MM-ddTHH:mm:ss" and "yyyy-MM-dd HH:mm" (seconds taken as 0).
_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}(:\d{2})?|T\d{2}:\d{2}:\d{2})$"
_NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_amount(c) -> Column:
    """Numeric revenue: null and NaN become 0.0; negative values (refunds) stay."""
    x = _col(c).cast("double")
    return F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x)


def lenient_number(c) -> Column:
    """Read text as a decimal number, ignoring surrounding spaces.

    Empty, null or unreadable text (thousands separators included), NaN and
    infinite values all become 0.0. Negative values stay.
    """
    s = F.trim(_col(c).cast("string"))
    # Checked first: a cast also takes forms such as 12d and 0x1p3.
    x = F.when(s.rlike(_NUMBER_PATTERN), s.try_cast("double"))
    bad = x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return F.when(bad, F.lit(0.0)).otherwise(x)


def parse_event_time(c) -> Column:
    """Parse event time text into ``TIMESTAMP_NTZ``, or null when unreadable.

    Surrounding spaces are ignored. Only the three accepted forms parse; any
    other text, an impossible date, empty text or null gives null.
    """
    s = F.trim(_col(c).cast("string"))
    return F.when(s.rlike(_TIME_PATTERN), s.try_cast("timestamp_ntz"))


def is_valid_date_text(c) -> Column:
    """True when text is a real calendar date written as yyyy-MM-dd."""
    s = _col(c)
    parsed = F.try_make_timestamp_ntz(
        F.substring(s, 1, 4).cast("int"),
        F.substring(s, 6, 2).cast("int"),
        F.substring(s, 9, 2).cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit(0),
    )
    return F.coalesce(s.rlike(_DATE_PATTERN) & parsed.isNotNull(), F.lit(False))


def channel_label(c) -> Column:
    """Channel text kept exactly as written; a missing channel becomes ``(unknown)``."""
    return F.coalesce(_col(c).cast("string"), F.lit(UNKNOWN_CHANNEL))


def strip_unicode_space(c) -> Column:
    """Remove leading and trailing white space, Unicode white space included."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def day_start(date_text: str) -> _dt.datetime:
    """Midnight at the start of a ``yyyy-MM-dd`` date."""
    return _dt.datetime.strptime(date_text, "%Y-%m-%d")


def _ntz_literal(value: _dt.datetime) -> Column:
    # Built from text so that no time zone takes part in the conversion.
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def date_bounds(
    ts,
    start_date: str | None = None,
    end_date: str | None = None,
    whole_end_day: bool = False,
) -> Column:
    """Predicate for timestamps between two inclusive date bounds.

    The start bound means midnight at the start of that day. The end bound also
    means midnight, so the rest of the end day is excluded, unless
    ``whole_end_day`` is set, which keeps everything before the next day. Each
    bound applies on its own. Null timestamps never pass. Bounds are literals,
    so Spark pushes them into Parquet and JDBC scans.
    """
    t = _col(ts)
    cond = t.isNotNull()
    if start_date is not None:
        cond = cond & (t >= _ntz_literal(day_start(start_date)))
    if end_date is not None:
        end = day_start(end_date)
        if whole_end_day:
            cond = cond & (t < _ntz_literal(end + _dt.timedelta(days=1)))
        else:
            cond = cond & (t <= _ntz_literal(end))
    return cond
