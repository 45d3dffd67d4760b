"""How many clients were active over the last weeks, kept current from small daily sketches.

Distinct clients of several days can't be added up, as many come on more than one day. A
sketch of a day's clients can be merged with those of other days, so the table of daily
sketches is all that has to be kept: new sessions only add to it, late ones too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.functions.parsing import iso_timestamp
from shopmarts.sources.schemas import LOAD_TIME
from shopmarts.sources.store import TableStore

DAYS = 28
PRECISION = 14  # 2 to the power of so many registers: a standard error of 0.8%, and 16 KB for a busy day
LOADED = "loaded_until"


def daily_sketches(web_sessions: DataFrame) -> DataFrame:
    """Per day a sketch of the clients with a session on it. Sessions without a client or a readable time are left out."""
    days = web_sessions.select(F.to_date(iso_timestamp("session_at")).alias("day"), "client_id").where("day is not null and client_id is not null")
    return days.groupBy("day").agg(F.hll_sketch_agg("client_id", PRECISION).alias("clients"))


def update_sketches(spark: SparkSession, web_sessions: DataFrame, store: TableStore, table: str) -> DataFrame:
    """Adds the sessions loaded since the last run to the stored sketches, and returns these.

    Rows loaded at the very time where the last run ended are read again, since others may have come with them; a client that
    is already in a sketch doesn't change it.
    """
    loaded = (store.meta(table) or {}).get(LOADED)
    new = web_sessions if loaded is None else web_sessions.where(F.col(LOAD_TIME) >= F.lit(loaded).cast("timestamp_ntz"))
    until = new.agg(F.max(LOAD_TIME).cast("string")).first()[0]
    if loaded is not None and until is None:
        return store.read(table)
    sketches = daily_sketches(new)
    if loaded is not None:
        sketches = store.read(table).unionByName(sketches).groupBy("day").agg(F.hll_union_agg("clients").alias("clients"))
    store.publish(table, sketches, {LOADED: until})
    return store.read(table)


def rolling_active_clients(sketches: DataFrame, days: int = DAYS) -> DataFrame:
    """Per day up to the latest: about how many clients had a session on it or on the days before, ``days`` in all.

    Days without a session in that time have no row.
    """
    last = sketches.agg(F.max("day")).first()[0]
    windows = sketches.select(F.explode(F.sequence(F.col("day"), F.least(F.date_add("day", days - 1), F.lit(last).cast("date")))).alias("activity_date"), "clients")
    return windows.groupBy("activity_date").agg(F.hll_sketch_estimate(F.hll_union_agg("clients")).cast("double").alias("active_clients"))
