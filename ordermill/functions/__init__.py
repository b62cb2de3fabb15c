"""Column expressions built from Spark's native functions."""

from ordermill.functions.columns import (
    strip_ws,
    normalize_code,
    title_case,
    strip_corrupt_text,
    clean_money,
    coerce_number,
    blank_to_null,
    to_event_time,
    parse_timestamp,
    repair_timestamp,
    date_bucket,
    elapsed_days,
    month_index,
    exact,
    line_revenue,
    money,
    quantity_from_rating,
    round_half_even,
    safe_ratio,
    percent_change,
    duration_minutes,
    price_tier,
    spend_tier,
    keyed_code,
    ORDER_DATE_FORMATS,
    EPOCH,
    DURATION_PATTERN,
    WHITESPACE,
)

__all__ = [
    "strip_ws",
    "normalize_code",
    "title_case",
    "strip_corrupt_text",
    "clean_money",
    "coerce_number",
    "blank_to_null",
    "to_event_time",
    "parse_timestamp",
    "repair_timestamp",
    "date_bucket",
    "elapsed_days",
    "month_index",
    "exact",
    "line_revenue",
    "money",
    "quantity_from_rating",
    "round_half_even",
    "safe_ratio",
    "percent_change",
    "duration_minutes",
    "price_tier",
    "spend_tier",
    "keyed_code",
    "ORDER_DATE_FORMATS",
    "EPOCH",
    "DURATION_PATTERN",
    "WHITESPACE",
]
