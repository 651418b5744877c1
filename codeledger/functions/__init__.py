"""Scalar column functions: text repair, packed dates, calendar rules and flags."""

from codeledger.functions.dates import (
    effective_year,
    month_start,
    run_date,
    run_month,
    run_year,
    year_begin,
    year_end,
    year_text,
)
from codeledger.functions.flags import audit_user, recode_flag
from codeledger.functions.text import (
    concat_text,
    drop_trailing_point_zero,
    is_blank,
    is_valid_packed_date,
    null_if_token,
    packed_date,
    packed_date_text,
    replace_literal,
    restore_leading_zeros,
    slice_text,
    strip_whitespace,
    text_length,
    to_text,
)

__all__ = [
    "audit_user",
    "concat_text",
    "drop_trailing_point_zero",
    "effective_year",
    "is_blank",
    "is_valid_packed_date",
    "month_start",
    "null_if_token",
    "packed_date",
    "packed_date_text",
    "recode_flag",
    "replace_literal",
    "restore_leading_zeros",
    "run_date",
    "run_month",
    "run_year",
    "slice_text",
    "strip_whitespace",
    "text_length",
    "to_text",
    "year_begin",
    "year_end",
    "year_text",
]
