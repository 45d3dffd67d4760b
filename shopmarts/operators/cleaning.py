"""Cleaning of the eight raw sources into typed base tables.

Each function takes the raw DataFrame (as read with its declared schema) and
returns the cleaned rows lazily.  Ids become decimal text, as downstream
marts expose them; only orders are de-duplicated.  Load times are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmarts.functions import embedded_iso_date, is_blank, plain_decimal, stripped_amount
from shopmarts.functions.parsing import AMOUNT_STRIP_PATTERN

_TEXT = T.StringType()


def clean_sessions(raw: DataFrame) -> DataFrame:
    """Session rows with the id as text; the start time stays text and duplicates stay."""
    return raw.select("client_id", "ip", "os", "session_at", F.col("session_id").cast(_TEXT).alias("session_id"))


def clean_page_views(raw: DataFrame) -> DataFrame:
    """Page-view rows: session id as text and the page name as given."""
    return raw.select(F.col("session_id").cast(_TEXT).alias("session_id"), "page_name")


def clean_item_views(raw: DataFrame) -> DataFrame:
    """Item-view rows with integer quantities, decimal prices and the view time renamed."""
    return raw.select(
        F.col("session_id").cast(_TEXT).alias("session_id"),
        F.col("item_name").cast(_TEXT).alias("item_name"),
        F.col("item_view_at").alias("item_view_at_ts"),
        F.col("add_to_cart_quantity").cast(T.LongType()).alias("add_to_cart_quantity"),
        F.col("remove_from_cart_quantity").cast(T.LongType()).alias("remove_from_cart_quantity"),
        F.col("price_per_unit").cast(T.DecimalType(18, 2)).alias("price_per_unit"),
    )


ORDER_COLUMNS = (
    "order_id",
    "session_id",
    "client_name",
    "order_at_ts",
    "payment_method",
    "payment_info",
    "shipping_address",
    "shipping_cost",
    "state",
    "phone",
    "tax_rate",
)


def typed_orders(raw: DataFrame) -> DataFrame:
    """Order rows typed as in the cleaned table, before de-duplication."""
    return raw.select(
        F.col("order_id").cast(_TEXT).alias("order_id"),
        F.col("session_id").cast(_TEXT).alias("session_id"),
        F.col("client_name").cast(_TEXT).alias("client_name"),
        F.col("order_at").alias("order_at_ts"),
        F.col("payment_method").cast(_TEXT).alias("payment_method"),
        F.col("payment_info").cast(_TEXT).alias("payment_info"),
        F.col("shipping_address").cast(_TEXT).alias("shipping_address"),
        plain_decimal("shipping_cost", 18, 2).alias("shipping_cost"),
        F.col("state").cast(_TEXT).alias("state"),
        F.col("phone").cast(_TEXT).alias("phone"),
        F.col("tax_rate").cast(T.DoubleType()).alias("tax_rate"),
    )


def clean_orders(raw: DataFrame) -> DataFrame:
    """Order rows with lenient shipping cost; rows equal in all eleven columns appear once.

    Versions of an order that differ in any column, such as the phone, stay
    separate rows with the same order id.
    """
    return typed_orders(raw).distinct()


def clean_returns(raw: DataFrame) -> DataFrame:
    """Return rows: order id, return date and the raw refund word."""
    return raw.select("order_id", F.col("returned_at").alias("returned_date"), "is_refunded")


def _kept_expenses(raw: DataFrame) -> DataFrame:
    return raw.where(~is_blank("expense_type") & ~is_blank("expense_amount"))


def clean_expenses(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Expense rows with a type and an amount, the amount stripped of symbols and typed.

    An amount that is not a number once stripped (such as ``N/A``) becomes
    NULL; :func:`expense_amount_rejects` lists those rows.  With ``strict`` a
    plain cast is used instead, so such an amount fails the job (under ANSI mode).
    """
    amount = (
        F.regexp_replace(F.col("expense_amount"), AMOUNT_STRIP_PATTERN, "").cast(T.DecimalType(10, 2))
        if strict
        else stripped_amount("expense_amount", 10, 2)
    )
    return _kept_expenses(raw).select(F.col("date").alias("expense_date"), "expense_type", amount.alias("expense_amount"))


def expense_amount_rejects(raw: DataFrame) -> DataFrame:
    """Kept expense rows whose amount cannot become a number, with the raw amount text."""
    return _kept_expenses(raw).where(stripped_amount("expense_amount", 10, 2).isNull()).select(
        F.col("date").alias("expense_date"), "expense_type", "expense_amount"
    )


def clean_hr_joins(raw: DataFrame) -> DataFrame:
    """Hire rows with the hire date taken from the first date-shaped substring."""
    return raw.select(
        "employee_id", embedded_iso_date("hire_date").alias("hire_date"), "city", "annual_salary", "title"
    )


def clean_hr_quits(raw: DataFrame) -> DataFrame:
    """Quit rows: employee id and quit date, placeholder dates included."""
    return raw.select("employee_id", F.col("quit_date").cast(T.DateType()).alias("quit_date"))
