"""The employee roster, employment intervals and who is active when."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmarts.functions import daily_salary_rate, whole_text_date
from shopmarts.functions.business import MONEY6

DIM_EMPLOYEE_COLUMNS = ("employee_id", "hire_date", "quit_date", "city", "annual_salary", "title")


def dim_employee(hr_joins: DataFrame, hr_quits: DataFrame) -> DataFrame:
    """Employee roster: every raw hire row joined to every raw quit row of the same employee.

    Nothing is cleaned: the hire date stays raw text and repeated hires or
    quits multiply rows.  Hires without a quit keep a NULL quit date; quits of
    unknown employees are dropped.
    """
    quits = hr_quits.where(F.col("employee_id").isNotNull()).select("employee_id", "quit_date")
    return hr_joins.select("employee_id", "hire_date", "city", "annual_salary", "title").join(
        quits, "employee_id", "left"
    ).select(*DIM_EMPLOYEE_COLUMNS)


def employment_intervals(roster: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Roster rows whose whole hire date text is a date, as (id, salary, hire date, quit date).

    Accepts text hire dates (parsed) or date columns (kept).  A NULL quit
    date means still employed.  Repeated rows stay.  ``keep`` names further
    roster columns to carry along, such as city or title.
    """
    hire = roster["hire_date"]
    parsed = hire if isinstance(roster.schema["hire_date"].dataType, T.DateType) else whole_text_date(hire)
    return (
        roster.select("employee_id", "annual_salary", parsed.alias("hire_date"), "quit_date", *keep)
        .where(F.col("hire_date").isNotNull())
    )


def active_on(day) -> F.Column:
    """Interval row is active on ``day``: hired on or before it and not quit before it."""
    return (F.col("hire_date") <= day) & (F.col("quit_date").isNull() | (day <= F.col("quit_date")))


def active_roster_as_of(intervals: DataFrame, as_of) -> DataFrame:
    """Employees active on ``as_of``: active roster rows and their summed daily salary rate."""
    day = F.lit(as_of).cast(T.DateType())
    return (
        intervals.where(active_on(day))
        .groupBy("employee_id")
        .agg(
            F.count(F.lit(1)).alias("active_rows"),
            F.sum(daily_salary_rate("annual_salary")).cast(MONEY6).alias("daily_rate"),
        )
    )
