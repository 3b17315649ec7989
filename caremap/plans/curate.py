"""Curation of the raw registry tables into the served tables.

``prepare_facilities`` cleans, classifies, geolocates and enriches facility
records and keeps one region. Care activities and equipment lines are cleaned
on their own (``clean_activities``, ``clean_equipment``) and then attached to
the curated facilities with an inner join: a child whose facility is absent
(an orphan, or a facility of another region) drops, and a facility id held by
k curated rows repeats its children k times.

The statistics jobs never need the attached children: they aggregate the
cleaned children per facility id first and join that 1:1 (see
``plans.statistics``), which keeps the fan-out of the attach join out of
every aggregate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremap import rules as R
from caremap.functions.classify import (classify_activity, classify_facility,
                                        classify_folded)
from caremap.functions.codes import (commune_number, municipality_code,
                                     normalize_department, pad_code,
                                     parse_decimal, trim_ascii,
                                     truncated_number)
from caremap.functions.geo import lambert93_to_wgs84
from caremap.operators.membership import possible_members
from caremap.operators.relational import (distinct_rows, distinct_rows_by_hash, filter_region,
                                          padded_ids, require_columns, select_present)
from caremap.sources import registry

COMMUNE_COLUMNS = ("code_insee", "nom_commune", "population",
                   "latitude_commune", "longitude_commune")
CURATED_FACILITY_COLUMNS = R.FACILITY_COLUMNS + (
    "groupe", "code_insee", "longitude", "latitude") + COMMUNE_COLUMNS[1:]
# Facility columns copied onto each attached child row (all but the key).
FACILITY_PAYLOAD = CURATED_FACILITY_COLUMNS[1:]
CURATED_ACTIVITY_COLUMNS = R.ACTIVITY_COLUMNS + ("groupe_activites",) + FACILITY_PAYLOAD
CURATED_EQUIPMENT_COLUMNS = R.EQUIPMENT_COLUMNS + ("groupe_equipement", "nofinessej_etab") + \
    FACILITY_PAYLOAD[1:]
DEPARTMENT_COLUMNS = ("code_dept", "nom_dept", "population", "region")
FACILITY_REQUIRED = ("departement", "commune", "coordxet", "coordyet")


def prepare_communes(communes: DataFrame) -> DataFrame:
    """Municipality lookup: code padded to 5, name, population, centre."""
    return communes.select(
        pad_code("code_insee", 5).alias("code_insee"),
        F.col("nom_standard").alias("nom_commune"),
        truncated_number("population").alias("population"),
        parse_decimal("latitude_centre").alias("latitude_commune"),
        parse_decimal("longitude_centre").alias("longitude_commune"),
    )


def clean_facilities(facilities: DataFrame) -> DataFrame:
    """Facility rows up to geolocation, before the municipality join.

    The order of the steps is part of the result: rows are de-duplicated on
    their 18 raw columns after the id is padded and before the department
    is normalised, so rows that become equal later all stay.
    """
    return normalise_facility_rows(facility_key_rows(facilities).distinct())


def facility_key_rows(facilities: DataFrame) -> DataFrame:
    """The 18 raw columns with the id padded: the rows de-duplication sees."""
    require_columns(facilities, FACILITY_REQUIRED, "facility table")
    df = select_present(facilities, R.FACILITY_COLUMNS)
    return df.withColumn("nofinesset", pad_code("nofinesset", 9))


def normalise_facility_rows(df: DataFrame) -> DataFrame:
    """Steps after de-duplication: codes, numbers, group and position."""
    x = parse_decimal("coordxet")
    y = parse_decimal("coordyet")
    lon, lat = lambert93_to_wgs84(x, y)
    df = df.select(
        *[c for c in df.columns if c not in ("departement", "commune", "coordxet", "coordyet")],
        normalize_department("departement").alias("departement"),
        commune_number("commune").alias("commune"),
        x.alias("coordxet"), y.alias("coordyet"),
        classify_facility("libcategetab").alias("groupe"),
        lon.alias("longitude"), lat.alias("latitude"),
    )
    return df.withColumn("code_insee", municipality_code("departement", "commune"))


def prepare_facilities(facilities: DataFrame, communes: DataFrame,
                       departments: Sequence[str] | None = R.REGION_CODES) -> DataFrame:
    """Curated facility table of the given departments (None keeps all
    non-null departments)."""
    return enrich_facilities(clean_facilities(facilities), communes, departments)


def enrich_facilities(cleaned: DataFrame, communes: DataFrame,
                      departments: Sequence[str] | None = R.REGION_CODES,
                      extra: Sequence[str] = ()) -> DataFrame:
    """Municipality join and department filter of cleaned facility rows;
    ``extra`` columns are kept at the end."""
    curated = cleaned.join(prepare_communes(communes), "code_insee", "left")
    if departments is None:
        curated = curated.where(F.col("departement").isNotNull())
    else:
        curated = filter_region(curated, "departement", departments)
    return curated.select(*[c for c in CURATED_FACILITY_COLUMNS if c in curated.columns], *extra)


def activity_key_rows(activities: DataFrame) -> DataFrame:
    """Care activities: 6 columns, padded id and group, before de-duplication."""
    df = select_present(activities, R.ACTIVITY_COLUMNS)
    return df.withColumn("nofinesset", pad_code("nofinesset", 9)).withColumn(
        "groupe_activites", classify_activity("libactivite"))


def clean_activities(activities: DataFrame) -> DataFrame:
    """Care activities: 6 columns, padded id, group, exact de-duplication."""
    return activity_key_rows(activities).distinct()


def clean_equipment(equipment: DataFrame, distinct: Callable = distinct_rows) -> DataFrame:
    """Equipment lines: de-duplicated on every raw column first, then
    projected, padded and typed; rows made equal by that all stay."""
    return project_equipment(distinct(equipment, R.EQUIPMENT_COLUMNS))


def project_equipment(df: DataFrame) -> DataFrame:
    """Equipment steps after de-duplication on every raw column."""
    df = df.select(
        pad_code("nofinesset", 9).alias("nofinesset"),
        *[c for c in ("nofinessej", "libde", "libta", "libclient") if c in df.columns],
        parse_decimal("capinstot").alias("capinstot"),
    )
    return classify_folded(df, "libde", "groupe_equipement")


def attach_facility(children: DataFrame, facilities: DataFrame,
                    renames: dict[str, str] | None = None) -> DataFrame:
    """Inner join of cleaned children to curated facilities on the id."""
    payload = facilities
    for old, new in (renames or {}).items():
        payload = payload.withColumnRenamed(old, new)
    return children.join(payload, "nofinesset", "inner")


def prepare_activities(activities: DataFrame, facilities: DataFrame) -> DataFrame:
    """Curated care activities with their facility's columns."""
    out = attach_facility(clean_activities(activities), facilities)
    return out.select(*CURATED_ACTIVITY_COLUMNS)


def prepare_equipment(equipment: DataFrame, facilities: DataFrame, distinct: Callable = distinct_rows) -> DataFrame:
    """Curated equipment lines with their facility's columns; the
    facility's legal entity is named ``nofinessej_etab``."""
    out = attach_facility(clean_equipment(equipment, distinct), facilities,
                          {"nofinessej": "nofinessej_etab"})
    return out.select(*CURATED_EQUIPMENT_COLUMNS)


def department_population(communes: DataFrame,
                          departments: Sequence[tuple[str, str]] = R.REGION_DEPARTMENTS,
                          region: str = R.REGION_NAME) -> DataFrame:
    """Department dimension with population summed from municipalities.

    A department with municipalities but no population value gets 0; one
    with no municipality gets null.
    """
    spark = communes.sparkSession
    dims = spark.createDataFrame(list(departments), "code_dept string, nom_dept string")
    codes = [c for c, _ in departments]
    sums = (communes
            .select(pad_code(trim_ascii("dep_code"), 2).alias("code_dept"),
                    truncated_number("population").alias("population"))
            .where(F.col("code_dept").isin(codes))
            .groupBy("code_dept")
            .agg(F.coalesce(F.sum("population"), F.lit(0)).alias("population")))
    return (F.broadcast(dims).join(sums, "code_dept", "left")
            .select("code_dept", "nom_dept", F.col("population").cast("bigint"),
                    F.lit(region).alias("region"))
            .orderBy("code_dept"))


class Curated:
    """The curated tables of one registry, built lazily from raw tables."""

    def __init__(self, facilities: DataFrame, activities: DataFrame,
                 equipment: DataFrame, communes: DataFrame,
                 departments: Sequence[str] | None = R.REGION_CODES):
        self.raw_facilities = facilities
        self.raw_activities = activities
        self.raw_equipment = equipment
        self.raw_communes = communes
        self.departments = departments
        # What children are taken from; attaching keeps those of the facilities here.
        self._activity_source, self._equipment_source = activities, equipment
        self._distinct_lines = distinct_rows_by_hash

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str,
                    departments: Sequence[str] | None = R.REGION_CODES) -> "Curated":
        return cls(registry.read_facilities(spark, folder),
                   registry.read_activities(spark, folder),
                   registry.read_equipment(spark, folder),
                   registry.read_communes(spark, folder),
                   departments)

    def for_ids(self, ids: DataFrame) -> "Curated":
        """The tables of the requested facility ids only (padded to 9; repeated
        ids count once; unknown ids give nothing).

        Curation is row by row apart from de-duplications whose rows include
        the id, so restricting the raw rows by padded id first gives the same
        rows as restricting the curated tables, without de-duplicating whole
        tables. Adaptive execution broadcasts the id list if it measures few bytes.
        Cleaned and curated children follow from the requested facilities, so all
        raw lines need not be shuffled to find theirs.
        """
        wanted = padded_ids(ids).withColumnRenamed("nofinesset", "_id")

        def keep(raw: DataFrame) -> DataFrame:
            return raw.join(wanted, pad_code(raw["nofinesset"], 9) == wanted["_id"], "left_semi")

        part = Curated(keep(self.raw_facilities), keep(self.raw_activities),
                       keep(self.raw_equipment), self.raw_communes, self.departments)
        part._activity_source, part._equipment_source = self._activity_source, self._equipment_source
        part._distinct_lines = distinct_rows
        # Looked up by hash, so that no task sorts all lines of a facility with very many.
        part.facilities = part.facilities.hint("shuffle_hash")
        return part

    @cached_property
    def communes(self) -> DataFrame:
        return prepare_communes(self.raw_communes)

    @cached_property
    def facilities(self) -> DataFrame:
        return prepare_facilities(self.raw_facilities, self.raw_communes, self.departments)

    @cached_property
    def facility_places(self) -> DataFrame:
        """nofinesset and departement of the region's facilities, repeated rows
        included: enough for counting ids, and cheaper than curated rows."""
        rows = self.raw_facilities.select(
            pad_code("nofinesset", 9).alias("nofinesset"),
            normalize_department("departement").alias("departement"))
        if self.departments is None:
            return rows.where(F.col("departement").isNotNull())
        return filter_region(rows, "departement", self.departments)

    @cached_property
    def activity_ids(self) -> DataFrame:
        """Distinct facility ids of care activities."""
        return self.raw_activities.select(pad_code("nofinesset", 9).alias("nofinesset")).distinct()

    @cached_property
    def equipment_ids(self) -> DataFrame:
        """Distinct facility ids of equipment lines."""
        return self.raw_equipment.select(pad_code("nofinesset", 9).alias("nofinesset")).distinct()

    def _attachable(self, children: DataFrame) -> DataFrame:
        """Raw child rows without most of those that have no facility here, so
        that de-duplication does not shuffle rows which attaching drops."""
        return possible_members(children, pad_code("nofinesset", 9), self.facility_places.select("nofinesset"))

    @cached_property
    def attachable_activities(self) -> DataFrame:
        return self._attachable(self._activity_source)

    @cached_property
    def attachable_equipment(self) -> DataFrame:
        return self._attachable(self._equipment_source)

    @cached_property
    def activities_clean(self) -> DataFrame:
        """Cleaned care activities; those without a facility here may be absent."""
        return clean_activities(self.attachable_activities)

    @cached_property
    def equipment_clean(self) -> DataFrame:
        """Cleaned equipment lines; those without a facility here may be absent."""
        return clean_equipment(self.attachable_equipment)

    @cached_property
    def equipment_capacities(self) -> DataFrame:
        """Id, group and capacity of the rows of ``equipment_clean``: enough for
        statistics, and less to shuffle."""
        return project_equipment(distinct_rows(
            self.attachable_equipment, ("nofinesset", "libde", "capinstot"))).drop("libde")

    @cached_property
    def activities(self) -> DataFrame:
        return prepare_activities(self.attachable_activities, self.facilities)

    @cached_property
    def equipment(self) -> DataFrame:
        return prepare_equipment(self.attachable_equipment, self.facilities, self._distinct_lines)

    @cached_property
    def departments_dim(self) -> DataFrame:
        return department_population(self.raw_communes)


# Folder-level jobs: each reads the raw tables of ``folder``.

def prepare_communes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Curated municipality lookup."""
    return Curated.from_folder(spark, folder).communes


def prepare_facilities_job(spark: SparkSession, folder: str) -> DataFrame:
    """Curated facilities of the region."""
    return Curated.from_folder(spark, folder).facilities


def prepare_activities_job(spark: SparkSession, folder: str) -> DataFrame:
    """Curated care activities of the region's facilities."""
    return Curated.from_folder(spark, folder).activities


def prepare_equipment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Curated equipment lines of the region's facilities."""
    return Curated.from_folder(spark, folder).equipment


def list_departments(spark: SparkSession, folder: str) -> DataFrame:
    """Department dimension ordered by code."""
    return Curated.from_folder(spark, folder).departments_dim.orderBy("code_dept")
