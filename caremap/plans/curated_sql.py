"""Reference SQL (DuckDB dialect) for the curated tables.

The statements read the raw tables as views named ``registre_etab``,
``registre_soins``, ``registre_equip`` and ``ref_communes`` and restate the
curation rules independently of the Spark plans, so tests can compare the two.
``WITH_CURATED`` defines the CTEs ``communes_c``, ``f`` (facilities),
``a_clean``, ``e_clean``, ``a`` (activities), ``e`` (equipment) and ``d``
(department dimension); statistics queries append their own SELECT to it.
"""

from __future__ import annotations

from caremap import rules as R
from caremap.functions.text import fold_tables

WS = r"[\t\n\x0B\f\r\x1C-\x1F ]"
DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def q(s: str) -> str:
    """SQL string literal."""
    return "'" + s.replace("'", "''") + "'"


def trim_sql(e: str) -> str:
    return f"regexp_replace({e}, '^{WS}+|{WS}+$', '', 'g')"


def pad_sql(e: str, n: int) -> str:
    return f"(CASE WHEN length({e}) >= {n} THEN {e} ELSE lpad({e}, {n}, '0') END)"


def num_sql(e: str) -> str:
    t = trim_sql(e)
    return f"(CASE WHEN regexp_full_match({t}, '{DECIMAL_RE}') THEN TRY_CAST({t} AS DOUBLE) END)"


def whole_sql(e: str) -> str:
    d = num_sql(e)
    return f"(CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS BIGINT) END)"


def trunc_sql(e: str) -> str:
    return f"TRY_CAST(trunc({num_sql(e)}) AS BIGINT)"


def classifier_sql(text: str, rules: R.Rules) -> str:
    parts = []
    for label, kws in rules:
        cond = " OR ".join(f"contains({text}, {q(k)})" for k in kws)
        parts.append(f"WHEN {cond} THEN {q(label)}")
    return f"coalesce(CASE {' '.join(parts)} ELSE {q(R.FALLBACK_GROUP)} END, {q(R.FALLBACK_GROUP)})"


def _fold_sql(e: str) -> str:
    src, dst, multi = fold_tables()
    single = f"translate(coalesce({e}, ''), {q(src)}, {q(dst)})"
    entries = ", ".join(f"{q(k)}: {q(v)}" for k, v in multi.items())
    expanded = (f"array_to_string(list_transform(regexp_extract_all({single}, '(?s).'), "
                f"lambda ch: coalesce(MAP {{{entries}}}[ch], ch)), '')")
    ascii_only = f"regexp_replace({expanded}, '[^\\x00-\\x7F]', '', 'g')"
    collapsed = f"regexp_replace({ascii_only}, '{WS}+', ' ', 'g')"
    return f"lower(regexp_replace({collapsed}, '^ | $', '', 'g'))"


def lambert_sql(x: str, y: str) -> tuple[str, str]:
    from caremap.functions.geo import FALSE_EASTING, LAMBERT93, ORIGIN_LON
    k = LAMBERT93
    valid = f"({x} IS NOT NULL AND {y} IS NOT NULL AND {x} <> 0 AND {y} <> 0)"
    dx = f"({x} - {FALSE_EASTING!r})"
    dy = f"({k['y_origin']!r} - {y})"
    lon = f"({ORIGIN_LON!r} + degrees(atan2({dx}, {dy}) / {k['n']!r}))"
    chi = f"(pi() / 2 - 2 * atan(pow(sqrt({dx} * {dx} + {dy} * {dy}) / {k['aF']!r}, {1.0 / k['n']!r})))"
    lat = (f"degrees({chi} + {k['c2']!r} * sin(2 * {chi}) + {k['c4']!r} * sin(4 * {chi}) "
           f"+ {k['c6']!r} * sin(6 * {chi}) + {k['c8']!r} * sin(8 * {chi}))")
    return f"(CASE WHEN {valid} THEN {lon} END)", f"(CASE WHEN {valid} THEN {lat} END)"


REGION_LIST = ", ".join(q(c) for c in R.REGION_CODES)
DEPARTMENT_VALUES = ", ".join(f"({q(c)}, {q(n)})" for c, n in R.REGION_DEPARTMENTS)

FACILITY_PAYLOAD = ("nofinessej, rs, rslongue, departement, commune, complrs, compldistrib, "
                    "numvoie, typvoie, voie, compvoie, lieuditbp, libdepartement, libcategetab, "
                    "libcategagretab, coordxet, coordyet, groupe, code_insee, longitude, latitude, "
                    "nom_commune, population, latitude_commune, longitude_commune")

_LON, _LAT = lambert_sql("coordxet", "coordyet")

CURATED_COMMUNES_SQL = f"""
SELECT {pad_sql('code_insee', 5)} AS code_insee, nom_standard AS nom_commune,
       {trunc_sql('population')} AS population,
       {num_sql('latitude_centre')} AS latitude_commune,
       {num_sql('longitude_centre')} AS longitude_commune
FROM ref_communes
"""


def facilities_sql(region_filter: str) -> str:
    """Curated facilities; ``region_filter`` is a condition on departement."""
    return f"""
SELECT f3.nofinesset, nofinessej, rs, rslongue, departement, commune, complrs, compldistrib,
       numvoie, typvoie, voie, compvoie, lieuditbp, libdepartement, libcategetab,
       libcategagretab, coordxet, coordyet, groupe, f3.code_insee, {_LON} AS longitude,
       {_LAT} AS latitude, c.nom_commune, c.population, c.latitude_commune, c.longitude_commune
FROM (
  SELECT f2.*, departement || commune AS code_insee FROM (
    SELECT nofinesset, nofinessej, rs, rslongue, lpad({trim_sql('departement')}, 2, '0') AS departement,
           {pad_sql(f"CAST({whole_sql('commune')} AS VARCHAR)", 3)} AS commune,
           complrs, compldistrib, numvoie, typvoie, voie, compvoie, lieuditbp, libdepartement,
           libcategetab, libcategagretab, {num_sql('coordxet')} AS coordxet,
           {num_sql('coordyet')} AS coordyet,
           {classifier_sql('lower(libcategetab)', R.FACILITY_RULES)} AS groupe
    FROM (SELECT DISTINCT {pad_sql('nofinesset', 9)} AS nofinesset, nofinessej, rs, rslongue,
                 departement, commune, complrs, compldistrib, numvoie, typvoie, voie, compvoie,
                 lieuditbp, libdepartement, libcategetab, libcategagretab, coordxet, coordyet
          FROM registre_etab) f1
  ) f2
) f3 LEFT JOIN communes_c c ON f3.code_insee = c.code_insee
WHERE {region_filter}
"""


CURATED_FACILITIES_SQL = facilities_sql(f"departement IN ({REGION_LIST})")

CLEAN_ACTIVITIES_SQL = f"""
SELECT DISTINCT {pad_sql('nofinesset', 9)} AS nofinesset, rsej, libactivite, libmodalite, libforme,
       datefin, {classifier_sql('lower(libactivite)', R.ACTIVITY_RULES)} AS groupe_activites
FROM registre_soins
"""

CLEAN_EQUIPMENT_SQL = f"""
SELECT nofinesset, nofinessej, libde, libta, libclient, capinstot,
       {classifier_sql('folded', R.EQUIPMENT_RULES)} AS groupe_equipement
FROM (SELECT {pad_sql('nofinesset', 9)} AS nofinesset, nofinessej, libde, libta, libclient,
             {num_sql('capinstot')} AS capinstot, {_fold_sql('libde')} AS folded
      FROM (SELECT DISTINCT * FROM registre_equip) r) r2
"""

DEPARTMENT_POPULATION_SQL = f"""
SELECT d0.code_dept, d0.nom_dept,
       CAST(CASE WHEN s.n IS NOT NULL THEN coalesce(s.pop, 0) END AS BIGINT) AS population,
       {q(R.REGION_NAME)} AS region
FROM (VALUES {DEPARTMENT_VALUES}) d0(code_dept, nom_dept)
LEFT JOIN (
  SELECT {pad_sql(trim_sql('dep_code'), 2)} AS code_dept,
         sum({trunc_sql('population')}) AS pop, count(*) AS n
  FROM ref_communes GROUP BY 1
) s ON s.code_dept = d0.code_dept
"""


def with_curated(facilities: str = CURATED_FACILITIES_SQL) -> str:
    return f"""WITH communes_c AS ({CURATED_COMMUNES_SQL}),
f AS MATERIALIZED ({facilities}),
a_clean AS MATERIALIZED ({CLEAN_ACTIVITIES_SQL}),
e_clean AS MATERIALIZED ({CLEAN_EQUIPMENT_SQL}),
a AS (SELECT ac.*, {', '.join('f.' + c.strip() for c in FACILITY_PAYLOAD.split(','))}
      FROM a_clean ac JOIN f ON ac.nofinesset = f.nofinesset),
e AS (SELECT ec.*, f.nofinessej AS nofinessej_etab,
             {', '.join('f.' + c.strip() for c in FACILITY_PAYLOAD.split(',')[1:])}
      FROM e_clean ec JOIN f ON ec.nofinesset = f.nofinesset),
d AS ({DEPARTMENT_POPULATION_SQL})
"""


WITH_CURATED = with_curated()

PREPARE_COMMUNES_SQL = f"{CURATED_COMMUNES_SQL}"
PREPARE_FACILITIES_SQL = WITH_CURATED + "SELECT * FROM f"
PREPARE_ACTIVITIES_SQL = WITH_CURATED + "SELECT * FROM a"
PREPARE_EQUIPMENT_SQL = WITH_CURATED + "SELECT * FROM e"
DEPARTMENT_POPULATION_ONLY_SQL = DEPARTMENT_POPULATION_SQL
LIST_DEPARTMENTS_SQL = DEPARTMENT_POPULATION_SQL + " ORDER BY code_dept"
