"""Access to care: how far inhabitants are from the nearest facility of each group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremap import rules as R
from caremap.operators.nearest import nearest_points
from caremap.plans.curate import Curated


def nearest_facilities(cur: Curated) -> DataFrame:
    """For every municipality of the region and facility group, the nearest facility and its distance.

    Distances run from the municipality's centre. The facility may lie in another municipality or
    department. Municipalities without a centre and facilities without coordinates are left out.
    """
    communes = cur.communes.where(F.substring("code_insee", 1, 2).isin(list(R.REGION_CODES)))
    centres = communes.select(F.col("code_insee").alias("origin"),
                              F.col("longitude_commune").alias("longitude"),
                              F.col("latitude_commune").alias("latitude"))
    facilities = cur.facilities.select(F.col("groupe").alias("group"), F.col("nofinesset").alias("id"),
                                       "longitude", "latitude")
    nearest = nearest_points(centres, facilities)
    return communes.join(nearest, communes["code_insee"] == nearest["origin"]).select(
        "code_insee", "nom_commune", "population", F.col("group").alias("groupe"),
        F.col("id").alias("nofinesset"), "distance_km")


def nearest_facilities_job(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest facilities from the raw tables of ``folder``."""
    return nearest_facilities(Curated.from_folder(spark, folder))
