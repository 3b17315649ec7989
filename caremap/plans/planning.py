"""Care planning: authorisations to renew, current facility records, what a new
delivery changed, and supply per department and municipality."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremap import rules as R
from caremap.functions.codes import pad_code, trim_ascii
from caremap.operators.counting import round_ratio_half_up
from caremap.plans.curate import (Curated, activity_key_rows, enrich_facilities,
                                  normalise_facility_rows, prepare_equipment)
from caremap.plans.statistics import equipment_capacity_matrix
from caremap.sources import registry

AUTHORISATION_KEY = ("nofinesset", "libactivite", "libmodalite", "libforme")
DEFAULT_AS_OF = datetime.date(2026, 6, 30)


def iso_date(text: Column) -> Column:
    """The date of text written YYYY-MM-DD; null for anything else."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def authorisation_date(text: Column) -> Column:
    """The date of text written YYYY-MM-DD or DD/MM/YYYY, spaces around it ignored."""
    trimmed = trim_ascii(text)
    return iso_date(F.regexp_replace(trimmed, r"^(\d{2})/(\d{2})/(\d{4})\z", "$3-$2-$1"))


def authorisation_renewals(cur: Curated, as_of: datetime.date = DEFAULT_AS_OF,
                           months: int = 12) -> DataFrame:
    """Authorised activities that have expired or end within ``months`` of ``as_of``.

    A renewed authorisation counts with its latest end; one without any
    readable end is left out.
    """
    # The latest end needs no de-duplication, so raw rows are aggregated map-side
    # and meet one row per facility id.
    ends = activity_key_rows(cur.raw_activities).groupBy(*AUTHORISATION_KEY).agg(
        F.min("groupe_activites").alias("groupe_activites"),
        F.max(authorisation_date(F.col("datefin"))).alias("date_fin"))
    due = ends.where(F.col("date_fin") <= F.add_months(F.lit(as_of), months))
    places = cur.facilities.groupBy("nofinesset").agg(F.min("departement").alias("departement"))
    return due.join(places, "nofinesset").select(
        *AUTHORISATION_KEY, "groupe_activites", "departement", "date_fin",
        (F.col("date_fin") < F.lit(as_of)).alias("expired"))


def latest_version_rows(facilities: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The raw row of every facility id's latest version, with the id padded.

    Versions without a readable date are older than any other; ties go to the
    version whose raw columns sort first, nulls first.
    """
    columns = R.FACILITY_COLUMNS[1:]
    # A minimum over a struct is combined map-side, unlike a window over the id.
    age = F.coalesce(-F.unix_date(iso_date(F.col("datemaj"))), F.lit(2**31 - 1))
    latest = facilities.groupBy(pad_code("nofinesset", 9).alias("nofinesset")).agg(
        F.min(F.struct(age.alias("age"), *columns, "datemaj", *extra)).alias("v"))
    return latest.select("nofinesset", *[f"v.{c}" for c in (*columns, "datemaj", *extra)])


def latest_facility_versions(facilities: DataFrame, communes: DataFrame) -> DataFrame:
    """One curated row per facility id: the version with the latest update date.

    The version is chosen before the region filter, so a facility that moved
    away is absent.
    """
    rows = latest_version_rows(facilities).withColumn("datemaj", iso_date(F.col("datemaj")))
    return enrich_facilities(normalise_facility_rows(rows), communes, extra=("datemaj",))


def registry_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Facilities added, removed or changed between two tables of latest versions.

    ``changed_columns`` names the differing columns in ascending order; the
    update date alone is no change.
    """
    compared = sorted(c for c in new.columns if c not in ("nofinesset", "datemaj"))
    pairs = old.select("nofinesset", F.struct(*compared).alias("o")).join(
        new.select("nofinesset", F.struct(*compared).alias("n")), "nofinesset", "full")
    differing = F.filter(F.array(*[
        F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c)) for c in compared]),
        lambda c: c.isNotNull())
    change = (F.when(F.col("o").isNull(), "added").when(F.col("n").isNull(), "removed")
              .otherwise("changed"))
    return (pairs.select(
        "nofinesset", change.alias("change"),
        F.when(change == "changed", differing)
        .otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.when(F.col("n").isNull(), F.col("o.departement"))
        .otherwise(F.col("n.departement")).alias("departement"))
        .where((F.col("change") != "changed") | (F.size("changed_columns") > 0)))


def department_group_capacity(cur: Curated) -> DataFrame:
    """Installed capacity for every department and equipment group, also per
    100,000 inhabitants; a department without lines of a group has 0."""
    # At most one entry per department, so the map of a group stays small.
    by_group = equipment_capacity_matrix(cur).groupBy("groupe_equipement").agg(
        F.map_from_entries(F.collect_list(F.struct("departement", "capacite_totale"))).alias("m"))
    codes = F.array(*[F.lit(c) for c in R.REGION_CODES])
    filled = by_group.select("groupe_equipement", "m", F.explode(codes).alias("code_dept")).select(
        "code_dept", "groupe_equipement",
        F.when(F.map_contains_key("m", F.col("code_dept")), F.element_at("m", F.col("code_dept")))
        .otherwise(F.lit(0.0)).alias("capacite_totale"))
    dims = F.broadcast(cur.departments_dim.select("code_dept", "nom_dept", "population"))
    per_head = F.when(F.col("population") != 0, F.try_divide(
        F.col("capacite_totale") * 100000, F.col("population")))
    return filled.join(dims, "code_dept").select(
        "code_dept", "nom_dept", "groupe_equipement", "population", "capacite_totale",
        per_head.alias("capacite_pour_100000"))


def legal_entity_concentration(equipment: DataFrame) -> DataFrame:
    """How far the installed capacity of each department and equipment group rests with single owners.

    ``equipment`` holds curated lines, each once; the owner is the facility's legal entity. Lines
    without capacity are left out. The index is the sum of squared shares times 10,000.
    """
    capacity = F.col("capacite")
    owned = equipment.where("capinstot > 0").groupBy(
        "departement", "groupe_equipement", F.col("nofinessej_etab").alias("entite")).agg(
        F.sum("capinstot").alias("capacite"))
    total = F.sum(capacity)
    return owned.groupBy("departement", "groupe_equipement").agg(
        F.count("entite").alias("nb_entites"), total.alias("capacite_totale"),
        F.min_by("entite", F.struct(-capacity, "entite")).alias("premiere_entite"),
        (F.max(capacity) / total).alias("part_premiere"),
        (F.sum(capacity * capacity) / (total * total) * 10000).alias("indice_concentration"))


def facility_density_by_commune(cur: Curated) -> DataFrame:
    """Facilities per 100,000 inhabitants of every municipality of the region,
    those without any facility included."""
    department = F.substring("code_insee", 1, 2)
    counts = cur.facilities.groupBy("code_insee").agg(F.count(F.lit(1)).alias("nb"))
    nb = F.coalesce("nb", F.lit(0))
    ratio = round_ratio_half_up(nb * F.lit(100000), F.col("population"), 2)
    return (cur.communes.where(department.isin(list(R.REGION_CODES)))
            .join(counts, "code_insee", "left")
            .select("code_insee", "nom_commune", department.alias("departement"),
                    nb.alias("nb_etablissements"), "population",
                    F.when(F.col("population") > 0, ratio).alias("etablissements_pour_100000")))


# Folder-level jobs over the raw tables of ``folder``.

def authorisation_renewals_job(spark: SparkSession, folder: str) -> DataFrame:
    return authorisation_renewals(Curated.from_folder(spark, folder))


def latest_facility_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    return latest_facility_versions(registry.read_facilities(spark, folder),
                                    registry.read_communes(spark, folder))


def department_group_capacity_job(spark: SparkSession, folder: str) -> DataFrame:
    return department_group_capacity(Curated.from_folder(spark, folder))


def facility_density_by_commune_job(spark: SparkSession, folder: str) -> DataFrame:
    return facility_density_by_commune(Curated.from_folder(spark, folder))


def legal_entity_concentration_job(spark: SparkSession, folder: str) -> DataFrame:
    return legal_entity_concentration(prepare_equipment(
        registry.read_equipment(spark, folder), latest_facility_versions_job(spark, folder)))
