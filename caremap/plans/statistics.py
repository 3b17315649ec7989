"""Territory statistics, rankings and counts over the curated tables.

Every figure about equipment or activities is computed from the cleaned
child tables aggregated per facility id (partial aggregation on the map side
absorbs a facility that holds a large share of the lines) and joined 1:1 to
the facility rows. The attached child tables repeat a child once per curated
row of its facility id; that multiplicity ``k`` is carried as a number, so
no aggregate ever reads the fanned-out join.

Per facility row the frame of ``facility_rows`` holds:

* ``k``: curated rows sharing its id;
* ``n_e``, ``n_a``, ``cap_e``: equipment lines, activity rows and summed
  capacity attached to this row (its id's cleaned children);
* ``e_id``, ``a_id``: attached child rows over all rows of its id (k × n).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremap import rules as R
from caremap.operators.counting import round_ratio_half_up
from caremap.operators.relational import filter_department, filter_equal, filter_like
from caremap.plans.curate import Curated


def _one() -> Column:
    return F.lit(1)


def equipment_by_id(cur: Curated) -> DataFrame:
    return cur.equipment_capacities.groupBy("nofinesset").agg(
        F.count(_one()).alias("n_e"), F.sum("capinstot").alias("cap_e"))


def activities_by_id(cur: Curated) -> DataFrame:
    return cur.activities_clean.groupBy("nofinesset").agg(F.count(_one()).alias("n_a"))


def versions_by_id(cur: Curated) -> DataFrame:
    """Curated rows per facility id."""
    return cur.facilities.groupBy("nofinesset").agg(F.count(_one()).alias("k"))


def facility_rows(cur: Curated, columns: tuple[str, ...] = (
        "departement", "libdepartement", "latitude", "nom_commune", "code_insee",
        "population", "groupe")) -> DataFrame:
    """Curated facility rows with their child figures (module docstring)."""
    # Versions per id come from an aggregate joined back rather than a window
    # over the id, so an id holding many rows is counted map-side and its
    # join partition can be split by adaptive execution.
    base = cur.facilities.select("nofinesset", *columns)
    versions = versions_by_id(cur).withColumnRenamed("nofinesset", "_id")
    f = base.join(versions, base["nofinesset"].eqNullSafe(versions["_id"])).drop("_id")
    f = f.join(equipment_by_id(cur), "nofinesset", "left").join(
        activities_by_id(cur), "nofinesset", "left")
    return f.select(
        *[F.col(c) for c in ("nofinesset",) + columns + ("k", "cap_e")],
        F.coalesce("n_e", F.lit(0)).alias("n_e"),
        F.coalesce("n_a", F.lit(0)).alias("n_a"),
        (F.col("k") * F.coalesce("n_e", F.lit(0))).alias("e_id"),
        (F.col("k") * F.coalesce("n_a", F.lit(0))).alias("a_id"))


def _joined_rows() -> Column:
    """Rows this facility row yields when joined to both child tables."""
    return F.greatest(F.col("e_id"), F.lit(1)) * F.greatest(F.col("a_id"), F.lit(1))


def facility_child_counts(cur: Curated) -> DataFrame:
    """Per facility id: versions, child counts, capacity and the fan-out a
    naive outer join of facilities with both child tables produces."""
    per_id = versions_by_id(cur).join(equipment_by_id(cur), "nofinesset", "left").join(
        activities_by_id(cur), "nofinesset", "left")
    nb_e = F.col("k") * F.coalesce("n_e", F.lit(0))
    nb_a = F.col("k") * F.coalesce("n_a", F.lit(0))
    return per_id.select(
        "nofinesset",
        F.col("k").alias("n_versions"),
        nb_e.alias("nb_equipements"),
        nb_a.alias("nb_activites"),
        (F.col("k") * F.col("cap_e")).alias("capacite_totale"),
        (F.col("k") * F.greatest(nb_e, F.lit(1)) * F.greatest(nb_a, F.lit(1))).alias("nb_joined_rows"))


def _territory(rows: DataFrame, key: str) -> DataFrame:
    """Facility counts of a territory, distinct ids with children and the
    naive-join fan-out, by two aggregation levels (territory and id, then
    territory) instead of distinct aggregates."""
    names = [] if key == "nom_commune" else [F.min("nom_commune").alias("nom_commune")]
    per_id = rows.groupBy(key, "nofinesset").agg(
        F.count(_one()).alias("n_rows"),
        F.max(F.col("n_e") > 0).alias("has_e"),
        F.max(F.col("n_a") > 0).alias("has_a"),
        F.min("libdepartement").alias("libdepartement"),
        *names,
        F.max("population").alias("population"),
        F.sum(_joined_rows()).alias("joined"))
    return per_id.groupBy(key).agg(
        F.min("libdepartement").alias("libdepartement"),
        *names,
        F.sum("n_rows").alias("nb_etablissements"),
        F.count_if("has_e").alias("nb_avec_equipements"),
        F.count_if("has_a").alias("nb_avec_soins"),
        F.max("population").alias("population"),
        F.sum("joined").alias("nb_joined_rows"))


def department_stats(cur: Curated, departement: str | None = None) -> DataFrame:
    """Per department: facility rows, facilities with equipment or care
    activities, population and the naive-join fan-out."""
    rows = filter_department(facility_rows(cur), departement)
    t = _territory(rows, "departement")
    dims = F.broadcast(cur.departments_dim.select(
        F.col("code_dept").alias("departement"), F.col("population").alias("dept_population")))
    return (t.join(dims, "departement", "left")
            .select("departement", "libdepartement", "nb_etablissements", "nb_avec_equipements",
                    "nb_avec_soins", F.col("dept_population").alias("population"),
                    "nb_joined_rows")
            .orderBy(F.desc("nb_etablissements"), F.asc("departement")))


def commune_stats(cur: Curated, commune: str | None = None) -> DataFrame:
    """Per municipality name (homonyms merge; unmatched facilities form one
    null group)."""
    rows = filter_equal(facility_rows(cur), "nom_commune", commune)
    return (_territory(rows, "nom_commune")
            .select("nom_commune", "libdepartement", "nb_etablissements", "nb_avec_equipements",
                    "nb_avec_soins", "population", "nb_joined_rows")
            .orderBy(F.desc("nb_etablissements"), F.asc_nulls_first("nom_commune")))


def commune_stats_by_code(cur: Curated, code_insee: str | None = None) -> DataFrame:
    """Per municipality code, so homonyms stay apart."""
    rows = filter_equal(facility_rows(cur), "code_insee", code_insee)
    return (_territory(rows, "code_insee")
            .select("code_insee", "nom_commune", "libdepartement", "nb_etablissements",
                    "nb_avec_equipements", "nb_avec_soins", "population", "nb_joined_rows")
            .orderBy(F.desc("nb_etablissements"), F.asc_nulls_first("code_insee")))


def _department_children(rows: DataFrame) -> DataFrame:
    """Per department: distinct ids, attached child rows and capacity."""
    per_id = rows.groupBy("departement", "nofinesset").agg(
        F.count(_one()).alias("n_rows"),
        F.min("libdepartement").alias("libdepartement"),
        F.max(F.col("n_e") > 0).alias("has_e"),
        F.max(F.col("n_a") > 0).alias("has_a"),
        F.count("latitude").alias("n_geo"),
        F.sum("n_e").alias("n_e"), F.sum("cap_e").alias("cap_e"), F.sum("n_a").alias("n_a"))
    return per_id.groupBy("departement").agg(
        F.min("libdepartement").alias("libdepartement"),
        F.count(_one()).alias("nb_ids"),
        F.sum("n_rows").alias("nb_etablissements"),
        F.count_if("has_e").alias("nb_avec_equipements"),
        F.count_if("has_a").alias("nb_avec_soins"),
        F.sum("n_geo").alias("n_geo"),
        F.sum("n_e").alias("nb_equipements"),
        F.sum("cap_e").alias("capacite_totale"),
        F.sum("n_a").alias("nb_activites"))


def department_capacity_stats(cur: Curated) -> DataFrame:
    """Per department: distinct facilities, equipment lines, installed
    capacity and care activities, each child table counted on its own."""
    return (_department_children(facility_rows(cur))
            .select("departement", "libdepartement",
                    F.col("nb_ids").alias("nb_etablissements"), "nb_equipements",
                    "capacite_totale", "nb_activites")
            .orderBy(F.desc("nb_etablissements"), F.asc("departement")))


def department_profile(cur: Curated) -> DataFrame:
    """One row per department of the dimension with facility, equipment,
    activity, geolocation and density figures."""
    per = _department_children(facility_rows(cur)).withColumnRenamed("departement", "code_dept")
    zero = F.lit(0).cast("bigint")
    nb = F.coalesce("nb_etablissements", zero)
    return (F.broadcast(cur.departments_dim).join(per, "code_dept", "left")
            .select("code_dept", "nom_dept", "population",
                    nb.alias("nb_etablissements"),
                    F.coalesce("nb_avec_equipements", zero).alias("nb_avec_equipements"),
                    F.coalesce("nb_avec_soins", zero).alias("nb_avec_soins"),
                    round_ratio_half_up(F.lit(100) * F.col("n_geo"), nb, 1).alias("pct_geolocalises"),
                    F.coalesce("nb_equipements", zero).alias("nb_equipements"),
                    "capacite_totale",
                    F.coalesce("nb_activites", zero).alias("nb_activites"),
                    round_ratio_half_up(nb * F.lit(100000), F.col("population"), 2)
                    .alias("etablissements_pour_100000"))
            .orderBy("code_dept"))


def _single_row(frames: list[DataFrame], columns: list[str]) -> DataFrame:
    """Merge one-row aggregates into one row without a join: union them
    (missing columns null) and keep each column's only value."""
    u = frames[0]
    for f in frames[1:]:
        u = u.unionByName(f, allowMissingColumns=True)
    return u.agg(*[F.max(c).alias(c) for c in columns])


def region_stats(cur: Curated) -> DataFrame:
    """One-row regional summary."""
    rows = facility_rows(cur, ("departement",))
    counts = rows.agg(
        F.count(_one()).alias("total_etablissements"),
        F.count_distinct("departement").alias("nb_departements"),
        F.sum("n_e").cast("bigint").alias("total_equipements"),
        F.sum("n_a").cast("bigint").alias("total_soins"))
    pop = cur.departments_dim.agg(F.sum("population").cast("bigint").alias("population_occitanie"))
    cols = ["total_etablissements", "nb_departements", "total_equipements", "total_soins",
            "population_occitanie"]
    out = _single_row([counts, pop], cols)
    return out.select(
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in cols[:4]],
        "population_occitanie")


def region_capacity_stats(cur: Curated) -> DataFrame:
    """One-row regional summary with capacity and geolocated facilities."""
    rows = facility_rows(cur, ("departement", "latitude"))
    out = rows.agg(
        F.count(_one()).alias("total_etablissements"),
        F.coalesce(F.sum("n_e"), F.lit(0)).cast("bigint").alias("total_equipements"),
        F.coalesce(F.sum("n_a"), F.lit(0)).cast("bigint").alias("total_activites"),
        F.sum("cap_e").alias("capacite_totale"),
        F.count_distinct("departement").alias("nb_departements"),
        F.count("latitude").alias("nb_geolocalises"))
    return out


def _child_groups(clean: DataFrame, group: str, cur: Curated,
                  capacity: bool = False) -> DataFrame:
    """Attached child rows (and capacity) per group: cleaned rows counted per
    (id, group), weighted by the id's curated rows."""
    aggs = [F.count(_one()).alias("n")]
    if capacity:
        aggs.append(F.sum("capinstot").alias("cap"))
    per = clean.groupBy("nofinesset", group).agg(*aggs).join(versions_by_id(cur), "nofinesset")
    out = [F.sum(F.col("k") * F.col("n")).alias("nb")]
    if capacity:
        out.append(F.sum(F.col("k") * F.col("cap")).alias("capacite"))
    return per.groupBy(group).agg(*out)


def equipment_group_stats(cur: Curated) -> DataFrame:
    """Per equipment group: attached lines and installed capacity."""
    g = "groupe_equipement"
    return (_child_groups(cur.equipment_capacities, g, cur, capacity=True)
            .where(F.col(g).isNotNull())
            .select(g, "nb", "capacite").orderBy(F.desc("nb"), F.asc(g)))


def activity_group_stats(cur: Curated) -> DataFrame:
    """Per care-activity group: attached activity rows."""
    g = "groupe_activites"
    return (_child_groups(cur.activities_clean, g, cur).where(F.col(g).isNotNull())
            .select(g, "nb").orderBy(F.desc("nb"), F.asc(g)))


def _check_k(k: int, upper: int) -> int:
    if not isinstance(k, int) or isinstance(k, bool) or not 1 <= k <= upper:
        raise ValueError(f"k must be an integer in 1..{upper}, got {k!r}")
    return k


def top_activity_groups(cur: Curated, k: int = R.DEFAULT_TOP_K) -> DataFrame:
    """The k care-activity groups with most attached activity rows."""
    k = _check_k(k, R.MAX_TOP_K)
    g = "groupe_activites"
    return (_child_groups(cur.activities_clean, g, cur).where(F.col(g).isNotNull())
            .select(g, F.col("nb").alias("nb_activites_de_soins"))
            .orderBy(F.desc("nb_activites_de_soins"), F.asc(g)).limit(k))


def top_equipment_groups(cur: Curated, k: int = 5) -> DataFrame:
    """The k equipment groups with most attached lines (a null group counts)."""
    k = _check_k(k, R.MAX_TOP_K)
    g = "groupe_equipement"
    return (_child_groups(cur.equipment_capacities, g, cur)
            .select(g, "nb").orderBy(F.desc("nb"), F.asc_nulls_first(g)).limit(k))


def top_activity_labels(cur: Curated, k: int = R.DEFAULT_TOP_K) -> DataFrame:
    """The k raw care-activity labels with most attached activity rows."""
    k = _check_k(k, R.MAX_TOP_K)
    g = "libactivite"
    return (_child_groups(cur.activities_clean, g, cur).where(F.col(g).isNotNull())
            .select(g, "nb").orderBy(F.desc("nb"), F.asc(g)).limit(k))


def facility_density(cur: Curated, departement: str | None = None,
                     groupe: str | None = None) -> DataFrame:
    """Facilities per 100,000 inhabitants by department and facility group."""
    f = filter_like(filter_department(cur.facilities, departement), "groupe", groupe)
    counts = f.groupBy("departement", "groupe").agg(
        F.min("libdepartement").alias("libdepartement"),
        F.count(_one()).alias("nb_etablissements"))
    dims = F.broadcast(cur.departments_dim.select(
        F.col("code_dept").alias("departement"), "population"))
    return (counts.join(dims, "departement", "inner")
            .select("departement", "libdepartement", "groupe", "nb_etablissements", "population",
                    round_ratio_half_up(F.col("nb_etablissements") * F.lit(100000),
                                        F.col("population"), 2).alias("etablissements_pour_100000"))
            .orderBy(F.asc("departement"), F.desc("nb_etablissements"), F.asc("groupe")))


def equipment_capacity_matrix(cur: Curated) -> DataFrame:
    """Attached equipment lines, facilities and capacity by department and
    equipment group."""
    g = "groupe_equipement"
    per = cur.equipment_capacities.groupBy("nofinesset", g).agg(
        F.count(_one()).alias("n"), F.sum("capinstot").alias("cap"))
    rows = cur.facilities.select("nofinesset", "departement").join(per, "nofinesset")
    per_id = rows.groupBy("departement", g, "nofinesset").agg(
        F.sum("n").alias("n"), F.sum("cap").alias("cap"))
    return (per_id.groupBy("departement", g).agg(
        F.sum("n").alias("nb"), F.count(_one()).alias("nb_etablissements"),
        F.sum("cap").alias("capacite_totale"))
        .orderBy(F.asc("departement"), F.desc("nb"), F.asc(g)))


def facility_count(cur: Curated) -> DataFrame:
    """Curated facility rows."""
    return cur.facilities.agg(F.count(_one()).alias("total"))


def facilities_by_department(cur: Curated) -> DataFrame:
    """Curated facility rows per department."""
    return (cur.facilities.groupBy("departement").agg(
        F.min("libdepartement").alias("libdepartement"), F.count(_one()).alias("nb"))
        .orderBy(F.desc("nb"), F.asc("departement")))


def facilities_with_care(cur: Curated) -> DataFrame:
    """Distinct facilities with at least one attached care activity."""
    ids = cur.facility_places.select("nofinesset").distinct().join(cur.activity_ids, "nofinesset")
    return ids.agg(F.count(_one()).alias("nb"))


def approx_facilities_with_care(cur: Curated, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of facilities with a care activity; repeated
    rows add nothing to a sketch, so rows are not de-duplicated first."""
    ids = cur.facility_places.join(cur.activity_ids, "nofinesset", "left_semi")
    return ids.agg(F.approx_count_distinct("nofinesset", rsd).cast("double").alias("nb"))


def approx_department_reach(cur: Curated, rsd: float = 0.01) -> DataFrame:
    """Per department: exact facility rows and sketched counts of facilities
    with equipment or care activities."""
    def reach(ids: DataFrame, name: str) -> DataFrame:
        return cur.facility_places.join(ids, "nofinesset", "left_semi").groupBy("departement").agg(
            F.approx_count_distinct("nofinesset", rsd).cast("double").alias(name))

    rows = cur.facilities.groupBy("departement").agg(F.count(_one()).alias("nb_etablissements"))
    names = ("nb_avec_equipements", "nb_avec_soins")
    return (rows.join(reach(cur.equipment_ids, names[0]), "departement", "left")
            .join(reach(cur.activity_ids, names[1]), "departement", "left")
            .select("departement", "nb_etablissements",
                    *[F.coalesce(n, F.lit(0.0)).alias(n) for n in names])
            .orderBy(F.desc("nb_etablissements"), F.asc("departement")))


def geolocation_pct(facilities: DataFrame) -> Column:
    return round_ratio_half_up(F.lit(100) * F.count("latitude"), F.count(_one()), 1)


def geolocation_rate(cur: Curated) -> DataFrame:
    """Percentage of curated facility rows with coordinates (1 decimal)."""
    return cur.facilities.agg(geolocation_pct(cur.facilities).alias("pct"))


def validation_report(cur: Curated, top: int = 5) -> DataFrame:
    """The post-load validation results as (check, item, value) rows."""
    def row(name: str, df: DataFrame, item: Column, value: Column) -> DataFrame:
        return df.select(F.lit(name).alias("check"), item.cast("string").alias("item"),
                         value.cast("double").alias("value"))

    null = F.lit(None).cast("string")
    act = _child_groups(cur.activities_clean, "groupe_activites", cur).orderBy(
        F.desc("nb"), F.asc_nulls_first("groupe_activites")).limit(top)
    eq = _child_groups(cur.equipment_capacities, "groupe_equipement", cur).orderBy(
        F.desc("nb"), F.asc_nulls_first("groupe_equipement")).limit(top)
    parts = [
        row("facility_count", facility_count(cur), null, F.col("total")),
        row("facilities_by_department", facilities_by_department(cur), F.col("departement"),
            F.col("nb")),
        row("facilities_with_care", facilities_with_care(cur), null, F.col("nb")),
        row("top_equipment_groups", eq, F.col("groupe_equipement"), F.col("nb")),
        row("top_activity_groups", act, F.col("groupe_activites"), F.col("nb")),
        row("geolocation_rate", geolocation_rate(cur), null, F.col("pct")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Folder-level jobs over the raw tables of ``folder``.

def _cur(spark: SparkSession, folder: str) -> Curated:
    return Curated.from_folder(spark, folder)


def facility_child_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return facility_child_counts(_cur(spark, folder))


def department_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return department_stats(_cur(spark, folder))


def commune_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return commune_stats(_cur(spark, folder))


def commune_stats_by_code_job(spark: SparkSession, folder: str) -> DataFrame:
    return commune_stats_by_code(_cur(spark, folder))


def department_capacity_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return department_capacity_stats(_cur(spark, folder))


def department_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return department_profile(_cur(spark, folder))


def region_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return region_stats(_cur(spark, folder))


def region_capacity_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return region_capacity_stats(_cur(spark, folder))


def equipment_group_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return equipment_group_stats(_cur(spark, folder))


def activity_group_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return activity_group_stats(_cur(spark, folder))


def top_activity_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_activity_groups(_cur(spark, folder))


def top_equipment_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_equipment_groups(_cur(spark, folder))


def top_activity_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_activity_labels(_cur(spark, folder))


def facility_density_job(spark: SparkSession, folder: str) -> DataFrame:
    return facility_density(_cur(spark, folder))


def equipment_capacity_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    return equipment_capacity_matrix(_cur(spark, folder))


def facility_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return facility_count(_cur(spark, folder))


def facilities_by_department_job(spark: SparkSession, folder: str) -> DataFrame:
    return facilities_by_department(_cur(spark, folder))


def facilities_by_department_national(spark: SparkSession, folder: str) -> DataFrame:
    """Curated facility rows per department for every department present."""
    return facilities_by_department(Curated.from_folder(spark, folder, departments=None))


def prepare_facilities_national(spark: SparkSession, folder: str) -> DataFrame:
    """Curated facilities of every department present (null department drops)."""
    return Curated.from_folder(spark, folder, departments=None).facilities


def facilities_with_care_job(spark: SparkSession, folder: str) -> DataFrame:
    return facilities_with_care(_cur(spark, folder))


def approx_facilities_with_care_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_facilities_with_care(_cur(spark, folder))


def approx_department_reach_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_department_reach(_cur(spark, folder))


def geolocation_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    return geolocation_rate(_cur(spark, folder))


def validation_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return validation_report(_cur(spark, folder))
