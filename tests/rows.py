"""Rows of a DataFrame in a form that compares across numeric and time types."""

import datetime as dt
import decimal


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]
