"""Column expressions for impression cleaning.

Each function takes and returns a ``Column`` and uses only Spark's built-in
functions, so the expressions run inside whole-stage code generation and
Catalyst can push projections and filters around them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600

# Text that is an optional sign followed by digits (\z: no trailing line break either).
INTEGER_TEXT_PATTERN = r"^[+-]?[0-9]+\z"
# Text that is a decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Period-of-day names and the hours that map to them (UTC).  Hours 0-5 and
# 18-23 are Night, 7-10 Morning, and the rest (6 and 11-17) Afternoon.
NIGHT, MORNING, AFTERNOON = "Night", "Morning", "Afternoon"
NIGHT_UNTIL, NIGHT_FROM = 5, 18
MORNING_HOURS = (7, 10)

# Markers for interest lists with no top-level code.
NO_INTEREST = "No interest"
EMPTY_INTERESTS = "Didn't work"
INTEREST_PREFIX = "IAB"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_hour(ts: Column | str) -> Column:
    """Hour of the day, 0-23, in UTC of an epoch-seconds value, whatever the session zone.

    Values sent in milliseconds are still read as seconds.  Null stays null.
    """
    ts = _col(ts)
    return F.floor(F.pmod(ts, F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")


def day_period(hour: Column | str, morning: tuple[int, int] = MORNING_HOURS) -> Column:
    """Night, Morning or Afternoon for an hour of the day; null stays null."""
    h = _col(hour)
    return (
        F.when(h.isNull(), F.lit(None).cast("string"))
        .when((h <= NIGHT_UNTIL) | (h >= NIGHT_FROM), F.lit(NIGHT))
        .when(h.between(morning[0], morning[1]), F.lit(MORNING))
        .otherwise(F.lit(AFTERNOON))
    )


def epoch_day(ts: Column | str) -> Column:
    """UTC day number since 1970-01-01 of an epoch-seconds value (floor division)."""
    ts = _col(ts)
    return ((ts - F.pmod(ts, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("bigint")


def hour_window_start(ts: Column | str) -> Column:
    """Start, in epoch seconds, of the UTC hour holding an epoch-seconds value."""
    ts = _col(ts)
    return ts - F.pmod(ts, F.lit(SECONDS_PER_HOUR))


def epoch_seconds_ntz(ts: Column | str) -> Column:
    """Exact epoch seconds (decimal, microseconds kept) of a wall-clock timestamp read as UTC.

    Built from the value's date and time-of-day fields, so no session time
    zone (and no daylight-saving shift) enters the result.
    """
    ts = _col(ts)
    days = F.unix_date(ts.cast("date")).cast("decimal(38,6)")
    clock = F.hour(ts) * 3600 + F.minute(ts) * 60
    return days * SECONDS_PER_DAY + clock.cast("decimal(38,6)") + F.date_part(F.lit("SECOND"), ts).cast("decimal(38,6)")


def normalize_interests(text: Column | str) -> Column:
    """Reduce a comma-separated interest list to its distinct top-level codes.

    The text is split on every ',' and '-'; pieces that begin with ``IAB``
    (case-sensitive, untrimmed) are kept in first-seen order without repeats
    and joined with ','.  Empty text gives ``Didn't work``; null text or text
    with no such piece gives ``No interest``.
    """
    text = _col(text)
    pieces = F.split(text, "[,-]", -1)
    codes = F.array_distinct(F.filter(pieces, lambda p: p.startswith(INTEREST_PREFIX)))
    # Every kept code starts with IAB, so an empty join means no code was kept.
    joined = F.array_join(codes, ",")
    return (
        F.when(text.isNull(), F.lit(NO_INTEREST))
        .when(text == "", F.lit(EMPTY_INTERESTS))
        .otherwise(F.coalesce(F.nullif(joined, F.lit("")), F.lit(NO_INTEREST)))
    )


def size_key(sizes: Column | str) -> Column:
    """Render an integer array as ``[300,250]``; null elements are skipped, null or empty gives ``[]``."""
    sizes = _col(sizes)
    return F.concat(F.lit("["), F.concat_ws(",", sizes.cast("array<string>")), F.lit("]"))


def size_text_key(text: Column | str) -> Column:
    """Size key for size text: bracketed text is kept as is, other text is wrapped, null gives ``[]``."""
    text = _col(text)
    return (
        F.when(text.isNull(), F.lit("[]"))
        .when(text.startswith("[") & text.endswith("]"), text)
        .otherwise(F.concat(F.lit("["), text, F.lit("]")))
    )


def null_if_empty(text: Column | str) -> Column:
    """Null for the empty string, the text otherwise."""
    text = _col(text)
    return F.when(text == "", F.lit(None).cast("string")).otherwise(text)


def parse_long_text(text: Column | str) -> Column:
    """Integer from text that, trimmed of spaces, is an optional sign and digits; null otherwise."""
    t = F.trim(_col(text))
    return F.when(t.rlike(INTEGER_TEXT_PATTERN), t.try_cast("bigint"))


def parse_double_text(text: Column | str) -> Column:
    """Double from text that, trimmed of spaces, is a decimal number or ``NaN``; null otherwise.

    Spark's own cast also accepts forms such as ``Infinity`` or ``1d``; the
    pattern keeps to plain decimal text, so ``n/a`` and ``0,75`` are null.
    """
    t = F.trim(_col(text))
    return F.when(t == "NaN", F.lit(float("nan"))).when(t.rlike(DECIMAL_TEXT_PATTERN), t.try_cast("double"))


def valid_double(x: Column | str) -> Column:
    """True when a double is neither null nor NaN."""
    x = _col(x)
    return x.isNotNull() & ~F.isnan(x)


def label_flag(label: Column | str) -> Column:
    """True when the label is exactly true (a boolean true or the text 'true'); never null."""
    return _col(label).cast("string").eqNullSafe(F.lit("true"))


def label_to_double(label: Column | str) -> Column:
    """1.0 when the label is exactly true, else 0.0 (null, 'True' and '1' included)."""
    return label_flag(label).cast("double")


def label_text(label: Column | str) -> Column:
    """Boolean label as the text 'true' or 'false'; null stays null."""
    return _col(label).cast("string")


def received_seconds(timestamp: Column | str) -> Column:
    """Epoch seconds of an event time that some senders give in milliseconds: values from 100,000,000,000 up."""
    t = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return F.when(t >= 100_000_000_000, F.floor(t / 1000)).otherwise(t)
