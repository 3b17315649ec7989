"""Audits of care authorisations: who held them, and when a facility had none."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caremap import rules as R
from caremap.functions.codes import normalize_department, pad_code
from caremap.operators.asof import versions_in_force
from caremap.operators.relational import filter_region
from caremap.plans.curate import Curated
from caremap.plans.planning import DEFAULT_AS_OF, authorisation_date, iso_date

AUTHORISATION = ("activite", "modalite", "forme", "noautor")
#: Stands for the last day of an authorisation without an end.
NO_END = datetime.date(9999, 12, 30)


def authorisation_holders(activities: DataFrame, history: DataFrame) -> DataFrame:
    """For each authorisation the facility version in force on its date, and whether the legal entity
    has changed since.

    ``history`` holds all known versions of the facilities; those without a readable update date are
    left out. Authorisations without a readable date, of unknown facilities, or of versions outside
    the region give no row.
    """
    padded = pad_code("nofinesset", 9).alias("nofinesset")
    versions = history.select(
        padded, iso_date(F.col("datemaj")).alias("day"),
        F.struct(*[F.col(c) for c in R.FACILITY_COLUMNS[1:]], F.col("datemaj")).alias("version")).where("day is not null")
    granted = activities.select(padded, *AUTHORISATION, iso_date(F.col("dateautor")).alias("day")).distinct()
    latest = versions.groupBy("nofinesset").agg(
        F.min(F.struct(-F.unix_date("day"), "version")).alias("last")).select(
        "nofinesset", F.col("last.version.nofinessej").alias("holder_now"))
    held = versions_in_force(granted, versions, "nofinesset")
    out = (granted.join(held, ["nofinesset", "day"]).join(latest, "nofinesset").select(
        "nofinesset", *AUTHORISATION, F.col("day").alias("dateautor"),
        iso_date(F.col("version.datemaj")).alias("date_version"), "version.nofinessej", "version.rs",
        normalize_department("version.departement").alias("departement"),
        (~F.col("version.nofinessej").eqNullSafe(F.col("holder_now"))).alias("titulaire_change")))
    return filter_region(out, "departement")


def authorisation_gaps(cur: Curated, as_of: datetime.date = DEFAULT_AS_OF) -> DataFrame:
    """Periods without any valid authorisation for a care activity that a facility once had.

    Authorisations hold from their date to their end, both included, for ever if they have no end. One
    whose dates cannot be read or run backwards is none. Periods that overlap or follow each other
    leave no gap; gaps count up to ``as_of``.
    """
    start, end = authorisation_date(F.col("dateautor")), authorisation_date(F.col("datefin"))
    periods = cur.raw_activities.select(
        pad_code("nofinesset", 9).alias("nofinesset"), "activite", start.alias("debut"),
        F.when(F.col("datefin").isNull(), F.lit(NO_END)).otherwise(end).alias("fin"))
    # One row for each first day, so that a facility with very many lines has few to walk through.
    periods = periods.where((F.col("fin") >= F.col("debut")) & (F.col("debut") <= F.lit(as_of))).groupBy(
        "nofinesset", "activite", "debut").agg(F.max("fin").alias("fin"))
    known = cur.facility_places.select("nofinesset").distinct()
    order = Window.partitionBy("nofinesset", "activite").orderBy("debut")
    walked = periods.join(known, "nofinesset", "left_semi").select(
        "nofinesset", "activite", F.max("fin").over(order).alias("covered"),
        F.lead("debut").over(order).alias("next"))
    first, last = F.date_add("covered", 1), F.coalesce(F.date_sub("next", 1), F.lit(as_of))
    return walked.select("nofinesset", "activite", first.alias("debut"), last.alias("fin"),
                         F.col("next").isNull().alias("en_cours")).where("debut <= fin").select(
        "nofinesset", "activite", "debut", "fin",
        (F.datediff("fin", "debut") + 1).cast("bigint").alias("jours"), "en_cours")


def authorisation_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps between the authorisations of the registry in ``folder``."""
    return authorisation_gaps(Curated.from_folder(spark, folder))
