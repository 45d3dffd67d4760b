"""Scalar column expressions: lenient parsing and shared business rules."""

from shopmarts.functions.business import (
    EXPENSE_COLUMNS,
    ORDER_REFUND_TOKENS,
    PRODUCT_REFUND_TOKENS,
    daily_salary_rate,
    flag,
    month_start,
    normalized_expense_type,
    refund_word_matches,
)
from shopmarts.functions.parsing import (
    embedded_iso_date,
    is_blank,
    iso_timestamp,
    plain_decimal,
    stripped_amount,
    whole_text_date,
)

__all__ = [
    "EXPENSE_COLUMNS",
    "ORDER_REFUND_TOKENS",
    "PRODUCT_REFUND_TOKENS",
    "daily_salary_rate",
    "embedded_iso_date",
    "flag",
    "is_blank",
    "iso_timestamp",
    "month_start",
    "normalized_expense_type",
    "plain_decimal",
    "refund_word_matches",
    "stripped_amount",
    "whole_text_date",
]
