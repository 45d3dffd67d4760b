"""Business rules shared by several marts, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Refund words, compared after lower-casing and without trimming.  The order
# mart and finance count a return as refunded when it says 'yes'; the product
# mart counts it when it says 'true'.
ORDER_REFUND_TOKENS = ("yes",)
PRODUCT_REFUND_TOKENS = ("true",)

# Expense types that finance books, after lower-casing and trimming spaces.
EXPENSE_COLUMNS = {
    "tech tool": "tech_tool_expense",
    "warehouse": "warehouse_expense",
    "other": "other_expense",
    "hr": "raw_hr_expense",
}

MONEY = T.DecimalType(38, 2)
MONEY6 = T.DecimalType(38, 6)
UNIT_PRICE = T.DecimalType(22, 6)
DAYS_PER_YEAR = 365


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def refund_word_matches(c, tokens) -> Column:
    """True when the lower-cased, untrimmed word is one of ``tokens``; NULL words never match."""
    return F.coalesce(F.lower(_col(c)).isin(list(tokens)), F.lit(False))


def normalized_expense_type(c) -> Column:
    """Lower-cased with leading and trailing spaces removed (tabs stay)."""
    return F.lower(F.trim(_col(c)))


def daily_salary_rate(c) -> Column:
    """Annual salary divided by 365, rounded half up to six decimals; NULL salary is 0."""
    return F.round(F.coalesce(_col(c), F.lit(0)) / F.lit(DAYS_PER_YEAR), 6)


def flag(condition: Column) -> Column:
    """0/1 integer flag."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast(T.IntegerType())


def month_start(c) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")
