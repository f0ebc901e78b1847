"""Erase users' events from the raw and the typed table.

All rows with one raw id are one event, and the event goes as a whole when any
of its rows names an erased user. So no later load or rebuild brings it back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.operators.fields import payload_fields
from eventlake.operators.silver import payload_text


def events_of_users(raw: DataFrame, typed: DataFrame, users: list[str]) -> DataFrame:
    """raw_id of every event that names one of `users`, compared exactly as stored.

    A payload that can't be read as one JSON object names a user if it holds the
    id between double quotes.
    """
    unreadable = payload_text(raw).where(~F.col("is_object"))
    quoted = reduce(lambda found, user: found | F.col("payload").contains(f'"{user}"'), users, F.lit(False))
    named = [typed.where(F.col("user_id").isin(users)), payload_fields(raw).where(F.col("user_id").isin(users)), unreadable.where(quoted)]
    return reduce(DataFrame.unionByName, [rows.select("raw_id") for rows in named]).distinct()


def erased_rows(raw: DataFrame, typed: DataFrame, events: DataFrame) -> DataFrame:
    """table_name and id of each stored row of the events."""
    tables = (("raw_events", raw.select(F.col("id").alias("raw_id"), "id")), ("web_events", typed.select("raw_id", "id")))
    return reduce(DataFrame.unionByName, [rows.join(events, "raw_id", "left_semi").select(F.lit(name).alias("table_name"), "id")
                                          for name, rows in tables])
