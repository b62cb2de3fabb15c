"""Column expressions used by the cleaning steps and reports.

Each function takes and returns ``Column`` objects built from Spark's
built-in functions, so they run inside whole-stage code generation with no
Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Timestamp text layouts accepted for order dates, tried in this order.
ORDER_DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "MM/dd/yyyy HH:mm")
# Value an unusable order date is repaired to.
EPOCH = "1970-01-01 00:00:00"
# Resolution time text: hours, minutes and seconds parts, letters in any case,
# optional spaces between the parts, anything allowed after the seconds.
DURATION_PATTERN = r"(?i)^(\d+)\s*h\s*(\d+)\s*m\s*(\d+)\s*s"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White-space characters removed by ``strip_ws``: space, tab, newline, carriage
# return, vertical tab and form feed.
WHITESPACE = " \t\n\r\x0b\x0c"


def strip_ws(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def normalize_code(c: ColumnOrName) -> Column:
    """Trim surrounding white space and upper-case: `` Resolved `` -> ``RESOLVED``."""
    return F.upper(strip_ws(c))


def title_case(c: ColumnOrName) -> Column:
    """Strip white space, then capitalise each run of letters.

    Runs of letters (any alphabet) get an upper-case first letter and lower-case
    rest; any non-letter starts a new run, so ``o'fallon-x`` becomes ``O'Fallon-X``.
    """
    runs = F.regexp_extract_all(strip_ws(c), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    return F.array_join(F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)),
                                                                 F.lower(F.substring(r, 2, 1 << 30)))), "")


def strip_corrupt_text(c: ColumnOrName) -> Column:
    """Delete non-ASCII and control characters (tabs and newlines too), then trim spaces."""
    return F.trim(F.regexp_replace(_col(c), r"[^\x20-\x7E]", ""))


def clean_money(c: ColumnOrName) -> Column:
    """Currency text to a number: keep digits and dots, NULL when that does not parse."""
    return F.regexp_replace(_col(c), r"[^0-9.]", "").try_cast("double")


def coerce_number(c: ColumnOrName, to_type: str, default=None) -> Column:
    """Cast to a numeric type, NULL (or ``default``) when the value does not convert."""
    out = _col(c).try_cast(to_type)
    return out if default is None else F.coalesce(out, F.lit(default).cast(to_type))


def blank_to_null(c: ColumnOrName) -> Column:
    """Empty or all-space text becomes NULL; other text is kept as it is."""
    col = _col(c)
    return F.when(F.trim(col) == "", F.lit(None).cast("string")).otherwise(col)


def to_event_time(c: ColumnOrName, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text to timestamp with one layout; anything else (``NULL``, empty, other layouts) -> NULL."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def parse_timestamp(c: ColumnOrName, formats: Sequence[str] = ORDER_DATE_FORMATS) -> Column:
    """First layout in ``formats`` that parses the whole text, else NULL."""
    return F.coalesce(*[F.try_to_timestamp(_col(c), F.lit(f)) for f in formats])


def repair_timestamp(c: ColumnOrName, formats: Sequence[str] = ORDER_DATE_FORMATS,
                     fallback: str = EPOCH) -> Column:
    """Parse with the first fitting layout; unusable or missing values become ``fallback``."""
    return F.coalesce(parse_timestamp(c, formats), F.to_timestamp(F.lit(fallback)))


def date_bucket(c: ColumnOrName, grain: str) -> Column:
    """Calendar key of a date or timestamp: ``year``, ``month``, ``year_month`` or ``day``."""
    col = _col(c)
    if grain == "year":
        return F.year(col)
    if grain == "month":
        return F.month(col)
    if grain == "year_month":
        return F.date_format(col, "yyyy-MM")
    if grain == "day":
        return F.to_date(col)
    raise ValueError(f"unknown grain {grain!r}")


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated."""
    return F.timestamp_diff("DAY", _col(start), _col(end))


def month_index(c: ColumnOrName) -> Column:
    """Months since year 0: ``12 * year + month``; differences give calendar-month offsets."""
    col = _col(c)
    return F.year(col) * 12 + F.month(col)


def exact(c: ColumnOrName, scale: int = 4, precision: int = 18) -> Column:
    """A money amount as an exact decimal, so sums do not depend on partitioning."""
    return _col(c).cast(f"decimal({precision},{scale})")


def line_revenue(quantity: ColumnOrName = "quantity", unit_price: ColumnOrName = "unit_price",
                 discount_percent: ColumnOrName = "discount_percent") -> Column:
    """Net line revenue ``quantity * unit_price * (1 - discount_percent / 100)`` as an exact decimal.

    Exact for prices of up to six and discounts of up to four decimals. Returns
    (negative quantities) give negative revenue; a price that is NULL or not a
    number gives NULL.
    """
    share = (F.lit(100) - exact(discount_percent, 4, 10)) * F.lit("0.01").cast("decimal(2,2)")
    return _col(quantity).cast("decimal(10,0)") * exact(unit_price, 6, 17) * share.cast("decimal(9,6)")


def money(c: ColumnOrName, places: int = 2) -> Column:
    """Round half away from zero to ``places`` and present as a double."""
    return F.round(_col(c), places).cast("double")


def quantity_from_rating(c: ColumnOrName) -> Column:
    """Rating rounded half to even as a whole quantity; missing is 0 and 0 becomes 1."""
    q = F.bround(F.coalesce(_col(c), F.lit(0.0)), 0).cast("int")
    return F.when(q == 0, F.lit(1)).otherwise(q)


def round_half_even(c: ColumnOrName, places: int = 2) -> Column:
    """Round half to even at ``places`` (the rule of ``numpy.round``)."""
    return F.bround(_col(c), places)


def safe_ratio(num: ColumnOrName, den: ColumnOrName, places: int = 4) -> Column:
    """``num / den`` rounded to ``places``, NULL when ``den`` is 0 or NULL."""
    return F.round(F.try_divide(_col(num).cast("double"), _col(den).cast("double")), places)


def percent_change(current: ColumnOrName, previous: ColumnOrName, places: int = 2) -> Column:
    """``(current - previous) / previous * 100`` rounded; NULL when previous is 0 or NULL."""
    cur, prev = _col(current).cast("double"), _col(previous).cast("double")
    return F.round(F.try_divide(cur - prev, prev) * 100, places)


def duration_minutes(c: ColumnOrName) -> Column:
    """Hours-minutes-seconds text to whole minutes, NULL when it does not match.

    The text is stripped of surrounding white space and must start with
    ``<h>h <m>m <s>s`` (any case, optional spaces); seconds of 30 or more add
    one minute. ``'0h 15m 29s'`` is 15, ``'0h 15m 30s'`` is 16, ``'65m'`` is NULL.
    """
    text = strip_ws(c)
    matched = text.rlike(DURATION_PATTERN)
    hours = F.regexp_extract(text, DURATION_PATTERN, 1).try_cast("int")
    minutes = F.regexp_extract(text, DURATION_PATTERN, 2).try_cast("int")
    seconds = F.regexp_extract(text, DURATION_PATTERN, 3).try_cast("bigint")
    total = F.try_add(F.try_multiply(hours, F.lit(60)), minutes)
    bump = F.when(seconds >= 30, F.lit(1)).otherwise(F.lit(0))
    return F.when(matched, F.try_add(total, bump)).cast("int")


def price_tier(c: ColumnOrName, lo: float = 1000, hi: float = 3000) -> Column:
    """``Budget`` below ``lo``, ``Mid-Range`` from ``lo`` to ``hi`` inclusive, else ``Premium`` (NULL too)."""
    col = _col(c)
    return F.when(col < lo, "Budget").when((col >= lo) & (col <= hi), "Mid-Range").otherwise("Premium")


def spend_tier(c: ColumnOrName, lo: float = 5000, hi: float = 10000) -> Column:
    """``High`` above ``hi``, ``Medium`` from ``lo`` to ``hi`` inclusive, else ``Low`` (NULL too)."""
    col = _col(c)
    return F.when(col > hi, "High").when((col >= lo) & (col <= hi), "Medium").otherwise("Low")


def keyed_code(c: ColumnOrName, key: bytes) -> Column:
    """A code for text that only those who know ``key`` can work out: its HMAC-SHA256 in hexadecimal."""
    key = (sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, _col(c).cast("binary")), 256))), 256)
