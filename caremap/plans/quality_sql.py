"""Reference SQL (DuckDB dialect) for the quality checks and audits."""

from __future__ import annotations

from caremap import rules as R
from caremap.plans.curate import CURATED_FACILITY_COLUMNS
from caremap.plans.curated_sql import (DECIMAL_RE, REGION_LIST, WITH_CURATED, _fold_sql,
                                       classifier_sql, lambert_sql, num_sql, pad_sql,
                                       trim_sql, whole_sql)

_NULLS = " UNION ALL ".join(
    f"SELECT 'nulls', '{c}', count(*) - count({c}) FROM f" for c in CURATED_FACILITY_COLUMNS)

QUALITY_REPORT_SQL = WITH_CURATED + f"""
SELECT 'rows' AS metric, NULL AS item, count(*) AS value FROM f
UNION ALL SELECT 'rows_by_department', departement, count(*) FROM f GROUP BY 2
UNION ALL {_NULLS}"""

KEY_CHECKS_SQL = WITH_CURATED + """,
k AS (SELECT count(*) AS n, count(*) - count(nofinesset) AS null_id,
             count(*) FILTER (WHERE nofinesset IS NOT NULL AND length(nofinesset) <> 9) AS bad_len,
             count(DISTINCT nofinesset) AS nd,
             count(*) FILTER (WHERE code_insee IS NOT NULL AND length(code_insee) <> 5) AS bad_code
      FROM f)
SELECT 'nofinesset_not_null', n, null_id, null_id = 0 FROM k
UNION ALL SELECT 'nofinesset_length', n, bad_len, bad_len = 0 FROM k
UNION ALL SELECT 'nofinesset_unique', n, n - nd, n - nd = 0 FROM k
UNION ALL SELECT 'code_insee_length', n, bad_code, bad_code = 0 FROM k"""

DOMAIN_CHECKS_SQL = WITH_CURATED + f""",
x AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE departement IS NULL OR departement NOT IN ({REGION_LIST})) AS bad
      FROM f),
y AS (SELECT (SELECT count(*) FROM d) AS dn,
             (SELECT count(*) FROM (VALUES {', '.join(f"('{c}')" for c in R.REGION_CODES)}) v(c)
              WHERE c NOT IN (SELECT code_dept FROM d))
             + (SELECT count(*) FROM d WHERE code_dept NOT IN ({REGION_LIST})) AS bad)
SELECT 'departement_in_region', n, bad, bad = 0 FROM x
UNION ALL SELECT 'facilities_exist', n, CASE WHEN n = 0 THEN 1 ELSE 0 END, n > 0 FROM x
UNION ALL SELECT 'departments_complete', dn, bad, bad = 0 FROM y"""

COORDINATE_CHECKS_SQL = WITH_CURATED + """,
c AS (SELECT count(latitude) AS nlat, count(*) FILTER (WHERE latitude NOT BETWEEN 41 AND 52) AS blat,
             count(longitude) AS nlon, count(*) FILTER (WHERE longitude NOT BETWEEN -5 AND 10) AS blon
      FROM f)
SELECT 'latitude_range', nlat, blat, nlat = 0 OR (nlat - blat) > 0.95 * nlat FROM c
UNION ALL SELECT 'longitude_range', nlon, blon, nlon = 0 OR (nlon - blon) > 0.95 * nlon FROM c"""

_KNOWN = f"(SELECT DISTINCT {pad_sql('nofinesset', 9)} AS id FROM registre_etab)"

ORPHAN_CHECK_SQL = WITH_CURATED + f"""
SELECT 'equipements_orphans_raw', count(*),
       count(*) FILTER (WHERE {pad_sql('nofinesset', 9)} NOT IN {_KNOWN}),
       count(*) FILTER (WHERE {pad_sql('nofinesset', 9)} NOT IN {_KNOWN}) = 0 FROM registre_equip
UNION ALL
SELECT 'activites_orphans_raw', count(*),
       count(*) FILTER (WHERE {pad_sql('nofinesset', 9)} NOT IN {_KNOWN}),
       count(*) FILTER (WHERE {pad_sql('nofinesset', 9)} NOT IN {_KNOWN}) = 0 FROM registre_soins
UNION ALL
SELECT 'equipements_orphans', count(*),
       count(*) FILTER (WHERE nofinesset NOT IN (SELECT nofinesset FROM f)),
       count(*) FILTER (WHERE nofinesset NOT IN (SELECT nofinesset FROM f)) = 0 FROM e
UNION ALL
SELECT 'activites_orphans', count(*),
       count(*) FILTER (WHERE nofinesset NOT IN (SELECT nofinesset FROM f)),
       count(*) FILTER (WHERE nofinesset NOT IN (SELECT nofinesset FROM f)) = 0 FROM a"""

ORPHAN_ROWS_SQL = f"""
SELECT 'equipements' AS source, {pad_sql('nofinesset', 9)} AS nofinesset, count(*) AS n_rows
FROM registre_equip WHERE {pad_sql('nofinesset', 9)} NOT IN {_KNOWN} GROUP BY 1, 2
UNION ALL
SELECT 'activites', {pad_sql('nofinesset', 9)}, count(*)
FROM registre_soins WHERE {pad_sql('nofinesset', 9)} NOT IN {_KNOWN} GROUP BY 1, 2"""

DUPLICATE_FACILITY_KEYS_SQL = WITH_CURATED + """
SELECT nofinesset, count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM f f2
        WHERE f2.nofinesset = f1.nofinesset)) AS n_distinct
FROM f f1 GROUP BY nofinesset HAVING count(*) > 1"""

UNMATCHED_COMMUNES_SQL = WITH_CURATED + """
SELECT code_insee, substr(code_insee, 1, 2) AS departement, count(*) AS n_facilities FROM f
WHERE code_insee IS NOT NULL AND code_insee NOT IN (SELECT code_insee FROM communes_c)
GROUP BY 1"""

COMMUNE_HOMONYMS_SQL = f"""
SELECT nom_standard AS nom_commune, count(DISTINCT {pad_sql('code_insee', 5)}) AS n_codes,
       count(DISTINCT {pad_sql(trim_sql('dep_code'), 2)}) AS n_departements
FROM ref_communes GROUP BY 1 HAVING count(DISTINCT {pad_sql('code_insee', 5)}) >= 2"""

COORDINATE_OUTLIERS_SQL = WITH_CURATED + """
SELECT nofinesset, departement, coordxet, coordyet, longitude, latitude FROM f
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND (latitude NOT BETWEEN 41 AND 52 OR longitude NOT BETWEEN -5 AND 10)"""


def _bad(table: str, column: str, whole: bool) -> str:
    t = trim_sql(column)
    cond = f"NOT regexp_full_match({t}, '{DECIMAL_RE}')"
    if whole:
        cond = f"({cond} OR {whole_sql(column)} IS NULL)"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS value, "
            f"count(*) AS n_rows FROM {table} WHERE {column} IS NOT NULL AND {cond} GROUP BY 3")


BAD_NUMBERS_SQL = " UNION ALL ".join([
    _bad("registre_etab", "coordxet", False), _bad("registre_etab", "coordyet", False),
    _bad("registre_etab", "commune", True), _bad("registre_equip", "capinstot", False)])

LABEL_GROUP_MAPPING_SQL = f"""
SELECT 'etablissement' AS kind, libcategetab AS label,
       {classifier_sql('lower(libcategetab)', R.FACILITY_RULES)} AS groupe, count(*) AS n_rows
FROM registre_etab GROUP BY 2
UNION ALL
SELECT 'activite', libactivite, {classifier_sql('lower(libactivite)', R.ACTIVITY_RULES)}, count(*)
FROM registre_soins GROUP BY 2
UNION ALL
SELECT 'equipement', libde, {classifier_sql(_fold_sql('libde'), R.EQUIPMENT_RULES)}, count(*)
FROM registre_equip GROUP BY 2"""

CLASSIFY_LEGACY_SQL = f"""
SELECT 'activite' AS kind, libactivite AS label,
       {classifier_sql('lower(libactivite)', R.LEGACY_ACTIVITY_RULES)} AS groupe
FROM (SELECT DISTINCT libactivite FROM registre_soins)
UNION ALL
SELECT 'equipement', libde, {classifier_sql(_fold_sql('libde'), R.LEGACY_EQUIPMENT_RULES)}
FROM (SELECT DISTINCT libde FROM registre_equip)"""

_X, _Y = num_sql("coordxet"), num_sql("coordyet")
_LON, _LAT = lambert_sql("x", "y")

GEOCODE_BOUNDED_SQL = f"""
SELECT coordxet, coordyet,
       CASE WHEN lat BETWEEN 41 AND 52 AND lon BETWEEN -5 AND 10 THEN round(lon, 6) END AS longitude,
       CASE WHEN lat BETWEEN 41 AND 52 AND lon BETWEEN -5 AND 10 THEN round(lat, 6) END AS latitude
FROM (SELECT coordxet, coordyet, {_LON} AS lon, {_LAT} AS lat
      FROM (SELECT DISTINCT coordxet, coordyet, {_X} AS x, {_Y} AS y FROM registre_etab))"""
