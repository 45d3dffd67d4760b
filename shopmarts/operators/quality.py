"""Data-quality checks over marts and raw sources.

Every check is a grouped aggregate whose result is small (one row per mart,
source, key value or word), so only counts ever reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmarts.functions import (
    EXPENSE_COLUMNS,
    ORDER_REFUND_TOKENS,
    PRODUCT_REFUND_TOKENS,
    flag,
    is_blank,
    iso_timestamp,
    normalized_expense_type,
    plain_decimal,
    refund_word_matches,
    stripped_amount,
    whole_text_date,
)
from shopmarts.functions.business import MONEY
from shopmarts.sources.schemas import FRESHNESS_DAYS, LOAD_TIME, SOURCE_SCHEMAS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value, NULL forming one group; combined map-side before the shuffle."""
    return df.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))


def unique_violations(df: DataFrame, key: str) -> DataFrame:
    """Non-null key values found on more than one row, with their row counts."""
    return _key_counts(df, key).where(F.col("k").isNotNull() & (F.col("n") > 1)).select(
        F.col("k").alias(key), F.col("n").alias("count")
    )


def not_null_violations(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is NULL."""
    return df.where(F.col(key).isNull())


def key_test_report(marts: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """The declared key tests: per mart, 'unique' and 'not_null' failures and a pass/fail status.

    'unique' fails on each distinct non-null key value found on more than
    one row; 'not_null' on each row with a NULL key.
    """
    frames = []
    for mart, key in keys.items():
        summary = _key_counts(marts[mart], key).agg(
            F.count_if(F.col("k").isNotNull() & (F.col("n") > 1)).cast(T.LongType()).alias("unique"),
            F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast(T.LongType()).alias("not_null"),
        )
        frames.append(
            summary.select(
                F.lit(mart).alias("mart"),
                F.lit(key).alias("key_column"),
                F.explode(
                    F.array(
                        F.struct(F.lit("unique").alias("test"), F.col("unique").alias("failures")),
                        F.struct(F.lit("not_null").alias("test"), F.col("not_null").alias("failures")),
                    )
                ).alias("t"),
            ).select("mart", "key_column", "t.test", "t.failures")
        )
    return _union(frames).withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def unique_key_violations(marts: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """Every non-null key value found on more than one row, as text, with its row count."""
    return _union(
        [
            _key_counts(marts[mart], key)
            .where(F.col("k").isNotNull() & (F.col("n") > 1))
            .select(F.lit(mart).alias("mart"), F.col("k").cast(T.StringType()).alias("key_value"), F.col("n").alias("occurrences"))
            for mart, key in keys.items()
        ]
    )


def null_key_violations(marts: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """Rows with a NULL key, per mart, zero included."""
    return _union(
        [
            marts[mart].agg(F.count_if(F.col(key).isNull()).cast(T.LongType()).alias("null_rows")).select(
                F.lit(mart).alias("mart"), "null_rows"
            )
            for mart, key in keys.items()
        ]
    )


def source_freshness(sources: dict[str, DataFrame], now, thresholds: dict[str, tuple[int, int]] = FRESHNESS_DAYS) -> DataFrame:
    """Per source: newest load time, its age in whole seconds and a pass, warn or error status.

    A threshold trips when the age exceeds it strictly; an empty source is an error.
    """
    clock = F.lit(now).cast(T.TimestampNTZType())
    frames = []
    for name, (warn_days, error_days) in thresholds.items():
        newest = sources[name].agg(F.max(LOAD_TIME).alias("max_loaded_at"))
        age = F.timestamp_diff("SECOND", F.col("max_loaded_at"), clock)
        frames.append(
            newest.select(
                F.lit(name).alias("source"),
                "max_loaded_at",
                age.cast(T.LongType()).alias("age_seconds"),
            ).withColumn(
                "status",
                F.when(F.col("max_loaded_at").isNull(), "error")
                .when(F.col("max_loaded_at") < clock - F.expr(f"interval {error_days} days"), "error")
                .when(F.col("max_loaded_at") < clock - F.expr(f"interval {warn_days} days"), "warn")
                .otherwise("pass"),
            )
        )
    return _union(frames)


# (relation name, child source, child column, parent source, parent column)
REFERENCES = (
    ("page_views.session_id", "page_views", "session_id", "web_sessions", "session_id"),
    ("item_views.session_id", "item_views", "session_id", "web_sessions", "session_id"),
    ("web_orders.session_id", "web_orders", "session_id", "web_sessions", "session_id"),
    ("order_returns.order_id", "order_returns", "order_id", "web_orders", "order_id"),
    ("hr_quits.employee_id", "hr_quits", "employee_id", "hr_joins", "employee_id"),
)


def orphan_rows_report(sources: dict[str, DataFrame], references=REFERENCES) -> DataFrame:
    """Per reference: child rows, rows with a NULL reference and rows pointing to no parent.

    Children are first counted per reference value, map-side, so a value held
    by a large share of rows (NULL included) is one row by the time it joins
    the distinct parent keys.
    """
    frames = []
    for relation, child, ref, parent, key in references:
        counts = sources[child].groupBy(F.col(ref).alias("ref")).agg(F.count(F.lit(1)).alias("n"))
        parents = sources[parent].select(F.col(key).alias("ref")).where(F.col("ref").isNotNull()).distinct().withColumn("_found", F.lit(True))
        joined = counts.join(parents, "ref", "left")
        frames.append(
            joined.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast(T.LongType()).alias("total_rows"),
                F.coalesce(F.sum(F.when(F.col("ref").isNull(), F.col("n"))), F.lit(0)).cast(T.LongType()).alias("null_rows"),
                F.coalesce(
                    F.sum(F.when(F.col("ref").isNotNull() & F.col("_found").isNull(), F.col("n"))), F.lit(0)
                ).cast(T.LongType()).alias("orphan_rows"),
            ).select(F.lit(relation).alias("relation"), "total_rows", "null_rows", "orphan_rows")
        )
    return _union(frames)


def unparseable_values_report(sources: dict[str, DataFrame]) -> DataFrame:
    """Per parsed text column: rows considered, NULL texts and non-NULL texts that fail to parse."""

    def summary(name: str, df: DataFrame, text: str, parsed) -> DataFrame:
        raw = F.col(text)
        return df.agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(raw.isNull()).alias("null_values"),
            F.count_if(raw.isNotNull() & parsed.isNull()).alias("bad_values"),
        ).select(F.lit(name).alias("column_name"), *[F.col(c).cast(T.LongType()).alias(c) for c in ("total_rows", "null_values", "bad_values")])

    kept_expenses = sources["expenses"].where(~is_blank("expense_type") & ~is_blank("expense_amount"))
    return _union(
        [
            summary("web_sessions.session_at", sources["web_sessions"], "session_at", iso_timestamp("session_at")),
            summary("web_orders.shipping_cost", sources["web_orders"], "shipping_cost", plain_decimal("shipping_cost")),
            summary("expenses.expense_amount", kept_expenses, "expense_amount", stripped_amount("expense_amount")),
            summary("hr_joins.hire_date", sources["hr_joins"], "hire_date", whole_text_date("hire_date")),
        ]
    )


def duplicate_rows_report(sources: dict[str, DataFrame]) -> DataFrame:
    """Per source: rows, distinct rows ignoring the load time, and exact repeats.

    Grouping by every column combines copies map-side, so even a row
    repeated millions of times costs one row per task in the shuffle.
    """
    frames = []
    for name, df in sources.items():
        cols = [c for c in df.columns if c != LOAD_TIME]
        frames.append(
            df.groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast(T.LongType()).alias("total_rows"), F.count(F.lit(1)).cast(T.LongType()).alias("distinct_rows"))
            .select(F.lit(name).alias("source"), "total_rows", "distinct_rows", (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"))
        )
    return _union(frames)


def expense_type_audit(clean_expenses_df: DataFrame) -> DataFrame:
    """Per normalized expense type: rows, total amount, unparsed amounts and whether finance books it."""
    kind = normalized_expense_type("expense_type")
    return clean_expenses_df.groupBy(kind.alias("type_normalized")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.coalesce(F.col("expense_amount"), F.lit(0))).cast(MONEY).alias("amount_total"),
        F.count_if(F.col("expense_amount").isNull()).alias("unparsed_rows"),
    ).withColumn("in_finance", F.coalesce(F.col("type_normalized").isin(list(EXPENSE_COLUMNS)), F.lit(False)))


def refund_vocabulary_audit(order_returns: DataFrame) -> DataFrame:
    """Per raw refund word: rows, and whether the order mart and the product mart treat it as a refund."""
    return order_returns.groupBy("is_refunded").agg(F.count(F.lit(1)).alias("rows")).select(
        "is_refunded",
        "rows",
        flag(refund_word_matches("is_refunded", ORDER_REFUND_TOKENS)).alias("refund_for_orders"),
        flag(refund_word_matches("is_refunded", PRODUCT_REFUND_TOKENS)).alias("refund_for_products"),
    )


def late_arrivals_by_source(sources: dict[str, DataFrame], lateness_hours: int = 24) -> DataFrame:
    """Per event source and load date: rows loaded, rows loaded over a day after their event, rows without event time."""
    event_times = {
        "web_sessions": iso_timestamp("session_at"),
        "item_views": F.col("item_view_at"),
        "web_orders": F.col("order_at"),
    }
    frames = []
    for name, event in event_times.items():
        loaded = F.col(LOAD_TIME)
        late = event.isNotNull() & (loaded > event + F.make_dt_interval(F.lit(0), F.lit(lateness_hours)))
        frames.append(
            sources[name]
            .groupBy(loaded.cast(T.DateType()).alias("load_date"))
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(late).alias("late_rows"),
                F.count_if(event.isNull()).alias("no_event_time"),
            )
            .select(F.lit(name).alias("source"), "load_date", "rows", "late_rows", "no_event_time")
        )
    return _union(frames)


_DATA_COLUMNS = {name: [f for f in schema.fieldNames() if f != LOAD_TIME] for name, schema in SOURCE_SCHEMAS.items()}
