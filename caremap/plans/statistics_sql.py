"""Reference SQL (DuckDB dialect) for the statistics jobs.

Written directly from the definitions over the attached child tables ``a``
and ``e`` of ``curated_sql.WITH_CURATED`` (fan-out included), so they check
the per-id arithmetic of ``plans.statistics`` independently.
"""

from __future__ import annotations

from caremap.plans.curated_sql import WITH_CURATED, facilities_sql, with_curated


def half_up(num: str, den: str, digits: int) -> str:
    """Exact half-up rounding of num/den for non-negative integers."""
    s = 10 ** digits
    return (f"(CASE WHEN coalesce({den}, 0) <> 0 THEN "
            f"CAST((2 * {s} * CAST({num} AS HUGEINT) + {den}) // (2 * CAST({den} AS HUGEINT)) AS DOUBLE) / {s} END)")


_PER_ROW = """
rows AS (
  SELECT f.*, coalesce(ce.n, 0) AS e_id, coalesce(ca.n, 0) AS a_id
  FROM f
  LEFT JOIN (SELECT nofinesset, count(*) AS n FROM e GROUP BY 1) ce ON ce.nofinesset = f.nofinesset
  LEFT JOIN (SELECT nofinesset, count(*) AS n FROM a GROUP BY 1) ca ON ca.nofinesset = f.nofinesset
)"""


def _territory_sql(key: str, extra: str, order: str) -> str:
    return WITH_CURATED + "," + _PER_ROW + f"""
SELECT {key}, {extra}
       min(libdepartement) AS libdepartement,
       count(*) AS nb_etablissements,
       count(DISTINCT CASE WHEN e_id > 0 THEN nofinesset END) AS nb_avec_equipements,
       count(DISTINCT CASE WHEN a_id > 0 THEN nofinesset END) AS nb_avec_soins,
       CAST(sum(greatest(e_id, 1) * greatest(a_id, 1)) AS BIGINT) AS nb_joined_rows
FROM rows GROUP BY {key} ORDER BY {order}"""


DEPARTMENT_STATS_SQL = f"""
SELECT t.departement, t.libdepartement, t.nb_etablissements, t.nb_avec_equipements,
       t.nb_avec_soins, d2.population, t.nb_joined_rows
FROM ({_territory_sql('departement', '', 'departement')}) t
LEFT JOIN ({WITH_CURATED} SELECT * FROM d) d2 ON d2.code_dept = t.departement
ORDER BY t.nb_etablissements DESC, t.departement"""

COMMUNE_STATS_SQL = f"""
SELECT nom_commune, libdepartement, nb_etablissements, nb_avec_equipements, nb_avec_soins,
       pop AS population, nb_joined_rows
FROM ({_territory_sql('nom_commune', 'max(population) AS pop,', 'nom_commune')}) t
ORDER BY nb_etablissements DESC, nom_commune NULLS FIRST"""

COMMUNE_STATS_BY_CODE_SQL = f"""
SELECT code_insee, nom, libdepartement, nb_etablissements, nb_avec_equipements, nb_avec_soins,
       pop AS population, nb_joined_rows
FROM ({_territory_sql('code_insee', 'min(nom_commune) AS nom, max(population) AS pop,', 'code_insee')}) t
ORDER BY nb_etablissements DESC, code_insee NULLS FIRST"""

FACILITY_CHILD_COUNTS_SQL = WITH_CURATED + """
SELECT v.nofinesset, v.k AS n_versions, coalesce(ce.n, 0) AS nb_equipements,
       coalesce(ca.n, 0) AS nb_activites, ce.cap AS capacite_totale,
       v.k * greatest(coalesce(ce.n, 0), 1) * greatest(coalesce(ca.n, 0), 1) AS nb_joined_rows
FROM (SELECT nofinesset, count(*) AS k FROM f GROUP BY 1) v
LEFT JOIN (SELECT nofinesset, count(*) AS n, sum(capinstot) AS cap FROM e GROUP BY 1) ce
  ON ce.nofinesset = v.nofinesset
LEFT JOIN (SELECT nofinesset, count(*) AS n FROM a GROUP BY 1) ca ON ca.nofinesset = v.nofinesset
"""

DEPARTMENT_CAPACITY_STATS_SQL = WITH_CURATED + """
SELECT fd.departement, fd.lib AS libdepartement, fd.nb AS nb_etablissements,
       coalesce(ed.n, 0) AS nb_equipements, ed.cap AS capacite_totale,
       coalesce(ad.n, 0) AS nb_activites
FROM (SELECT departement, min(libdepartement) AS lib, count(DISTINCT nofinesset) AS nb
      FROM f GROUP BY 1) fd
LEFT JOIN (SELECT departement, count(*) AS n, sum(capinstot) AS cap FROM e GROUP BY 1) ed
  ON ed.departement = fd.departement
LEFT JOIN (SELECT departement, count(*) AS n FROM a GROUP BY 1) ad ON ad.departement = fd.departement
ORDER BY nb_etablissements DESC, fd.departement"""

DEPARTMENT_PROFILE_SQL = WITH_CURATED + "," + _PER_ROW + f""",
fd AS (SELECT departement, count(*) AS nb, count(latitude) AS geo,
              count(DISTINCT CASE WHEN e_id > 0 THEN nofinesset END) AS ne,
              count(DISTINCT CASE WHEN a_id > 0 THEN nofinesset END) AS na
       FROM rows GROUP BY 1)
SELECT d.code_dept, d.nom_dept, d.population, coalesce(fd.nb, 0) AS nb_etablissements,
       coalesce(fd.ne, 0) AS nb_avec_equipements, coalesce(fd.na, 0) AS nb_avec_soins,
       {half_up('100 * fd.geo', 'fd.nb', 1)} AS pct_geolocalises,
       coalesce(ed.n, 0) AS nb_equipements, ed.cap AS capacite_totale,
       coalesce(ad.n, 0) AS nb_activites,
       {half_up('coalesce(fd.nb, 0) * 100000', 'd.population', 2)} AS etablissements_pour_100000
FROM d LEFT JOIN fd ON fd.departement = d.code_dept
LEFT JOIN (SELECT departement, count(*) AS n, sum(capinstot) AS cap FROM e GROUP BY 1) ed
  ON ed.departement = d.code_dept
LEFT JOIN (SELECT departement, count(*) AS n FROM a GROUP BY 1) ad ON ad.departement = d.code_dept
ORDER BY d.code_dept"""

REGION_STATS_SQL = WITH_CURATED + """
SELECT (SELECT count(*) FROM f) AS total_etablissements,
       (SELECT count(DISTINCT departement) FROM f) AS nb_departements,
       (SELECT count(*) FROM e) AS total_equipements,
       (SELECT count(*) FROM a) AS total_soins,
       (SELECT CAST(sum(population) AS BIGINT) FROM d) AS population_occitanie"""

REGION_CAPACITY_STATS_SQL = WITH_CURATED + """
SELECT (SELECT count(*) FROM f) AS total_etablissements,
       (SELECT count(*) FROM e) AS total_equipements,
       (SELECT count(*) FROM a) AS total_activites,
       (SELECT sum(capinstot) FROM e) AS capacite_totale,
       (SELECT count(DISTINCT departement) FROM f) AS nb_departements,
       (SELECT count(latitude) FROM f) AS nb_geolocalises"""

EQUIPMENT_GROUP_STATS_SQL = WITH_CURATED + """
SELECT groupe_equipement, count(*) AS nb, sum(capinstot) AS capacite FROM e
WHERE groupe_equipement IS NOT NULL GROUP BY 1 ORDER BY nb DESC, groupe_equipement"""

ACTIVITY_GROUP_STATS_SQL = WITH_CURATED + """
SELECT groupe_activites, count(*) AS nb FROM a
WHERE groupe_activites IS NOT NULL GROUP BY 1 ORDER BY nb DESC, groupe_activites"""

TOP_ACTIVITY_GROUPS_SQL = WITH_CURATED + """
SELECT groupe_activites, count(*) AS nb_activites_de_soins FROM a
WHERE groupe_activites IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"""

TOP_EQUIPMENT_GROUPS_SQL = WITH_CURATED + """
SELECT groupe_equipement, count(*) AS nb FROM e GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 5"""

TOP_ACTIVITY_LABELS_SQL = WITH_CURATED + """
SELECT libactivite, count(*) AS nb FROM a WHERE libactivite IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"""

FACILITY_DENSITY_SQL = WITH_CURATED + f"""
SELECT c.departement, c.lib AS libdepartement, c.groupe, c.nb AS nb_etablissements, d.population,
       {half_up('c.nb * 100000', 'd.population', 2)} AS etablissements_pour_100000
FROM (SELECT departement, groupe, min(libdepartement) AS lib, count(*) AS nb FROM f GROUP BY 1, 2) c
JOIN d ON d.code_dept = c.departement
ORDER BY c.departement, c.nb DESC, c.groupe"""

EQUIPMENT_CAPACITY_MATRIX_SQL = WITH_CURATED + """
SELECT departement, groupe_equipement, count(*) AS nb, count(DISTINCT nofinesset) AS nb_etablissements,
       sum(capinstot) AS capacite_totale
FROM e GROUP BY 1, 2 ORDER BY 1, 3 DESC, 2"""

FACILITY_COUNT_SQL = WITH_CURATED + "SELECT count(*) AS total FROM f"

FACILITIES_BY_DEPARTMENT_SQL = WITH_CURATED + """
SELECT departement, min(libdepartement) AS libdepartement, count(*) AS nb FROM f
GROUP BY 1 ORDER BY nb DESC, departement"""

FACILITIES_BY_DEPARTMENT_NATIONAL_SQL = with_curated(facilities_sql("departement IS NOT NULL")) + """
SELECT departement, min(libdepartement) AS libdepartement, count(*) AS nb FROM f
GROUP BY 1 ORDER BY nb DESC, departement"""

PREPARE_FACILITIES_NATIONAL_SQL = with_curated(facilities_sql("departement IS NOT NULL")) + \
    "SELECT * FROM f"

FACILITIES_WITH_CARE_SQL = WITH_CURATED + "SELECT count(DISTINCT nofinesset) AS nb FROM a"

GEOLOCATION_RATE_SQL = WITH_CURATED + f"""
SELECT {half_up('100 * count(latitude)', 'count(*)', 1)} AS pct FROM f"""

VALIDATION_REPORT_SQL = WITH_CURATED + f"""
SELECT 'facility_count' AS "check", NULL AS item, CAST(count(*) AS DOUBLE) AS value FROM f
UNION ALL
SELECT 'facilities_by_department', departement, CAST(count(*) AS DOUBLE) FROM f GROUP BY 2
UNION ALL
SELECT 'facilities_with_care', NULL, CAST(count(DISTINCT nofinesset) AS DOUBLE) FROM a
UNION ALL
SELECT * FROM (SELECT 'top_equipment_groups', groupe_equipement, CAST(count(*) AS DOUBLE) AS v
               FROM e GROUP BY 2 ORDER BY v DESC, 2 NULLS FIRST LIMIT 5)
UNION ALL
SELECT * FROM (SELECT 'top_activity_groups', groupe_activites, CAST(count(*) AS DOUBLE) AS v
               FROM a GROUP BY 2 ORDER BY v DESC, 2 NULLS FIRST LIMIT 5)
UNION ALL
SELECT 'geolocation_rate', NULL, {half_up('100 * count(latitude)', 'count(*)', 1)} FROM f"""
