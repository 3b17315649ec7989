"""Join events to the version of their key that was in force on their day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def versions_in_force(events: DataFrame, versions: DataFrame, key: str) -> DataFrame:
    """The version in force for every key and day of ``events``: key, day, version.

    ``events`` holds the key and a ``day``, ``versions`` the key, the ``day`` from which a version
    holds and a ``version`` of any type, the smallest of which counts if a key has several on one
    day. Days before the first version get the first one. Keys without a version give no row.

    Both sides are cut to one row for each key and day first. However many events a key has, the task
    that walks through its days sees no more of them than the calendar has.
    """
    days = events.select(key, "day").where("day is not null").distinct()
    starts = versions.where("day is not null").groupBy(key, "day").agg(F.min("version").alias("version"))
    missing = F.lit(None).cast(starts.schema["version"].dataType)
    line = days.select(key, "day", missing.alias("version"), F.lit(True).alias("asked")).unionByName(
        starts.withColumn("asked", F.lit(False)))
    so_far = Window.partitionBy(key).orderBy("day")
    whole = so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = F.coalesce(F.last("version", ignorenulls=True).over(so_far),
                       F.first("version", ignorenulls=True).over(whole))
    return line.withColumn("version", found).where("asked and version is not null").drop("asked")
