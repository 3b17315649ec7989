"""Reference SQL (DuckDB dialect) for the care-planning jobs."""

from __future__ import annotations

from caremap import rules as R
from caremap.plans.curated_sql import (REGION_LIST, WITH_CURATED, facilities_sql, pad_sql,
                                       trim_sql, with_curated)

_END = trim_sql("datefin")

AUTHORISATION_RENEWALS_SQL = WITH_CURATED + f"""
SELECT nofinesset, libactivite, libmodalite, libforme, min(groupe_activites) AS groupe_activites,
       min(departement) AS departement, max(fin) AS date_fin, max(fin) < DATE '2026-06-30' AS expired
FROM (SELECT a.*, coalesce(
        CASE WHEN regexp_full_match({_END}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             THEN TRY_CAST({_END} AS DATE) END,
        CASE WHEN regexp_full_match({_END}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
             THEN CAST(try_strptime({_END}, '%d/%m/%Y') AS DATE) END) AS fin FROM a) x
GROUP BY nofinesset, libactivite, libmodalite, libforme
HAVING max(fin) <= DATE '2027-06-30'"""

_RAW = ", ".join(R.FACILITY_COLUMNS[1:])
_ORDER = ", ".join(f"{c} NULLS FIRST" for c in R.FACILITY_COLUMNS[1:])
_LATEST = f"""(
  SELECT * FROM (
    SELECT {pad_sql('nofinesset', 9)} AS nofinesset, {_RAW},
           CASE WHEN regexp_full_match(datemaj, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN TRY_CAST(datemaj AS DATE) END AS datemaj
    FROM registre_etab) v
  QUALIFY row_number() OVER (PARTITION BY nofinesset
                             ORDER BY datemaj DESC NULLS LAST, {_ORDER}) = 1)"""

_WITH_LATEST = with_curated(
    facilities_sql(f"departement IN ({REGION_LIST})").replace("FROM registre_etab", f"FROM {_LATEST} r"))

LATEST_FACILITY_VERSIONS_SQL = _WITH_LATEST + f"""
SELECT f.*, l.datemaj FROM f JOIN {_LATEST} l ON f.nofinesset IS NOT DISTINCT FROM l.nofinesset"""

LEGAL_ENTITY_CONCENTRATION_SQL = _WITH_LATEST + """
SELECT departement, groupe_equipement, count(*) AS nb_entites, sum(cap) AS capacite_totale,
       first(entite ORDER BY cap DESC, entite) AS premiere_entite, max(cap) / sum(cap) AS part_premiere,
       sum(cap * cap) / (sum(cap) * sum(cap)) * 10000 AS indice_concentration
FROM (SELECT departement, groupe_equipement, nofinessej_etab AS entite, sum(capinstot) AS cap
      FROM e WHERE capinstot > 0 GROUP BY ALL) o
GROUP BY departement, groupe_equipement"""

DEPARTMENT_GROUP_CAPACITY_SQL = WITH_CURATED + """
SELECT code_dept, nom_dept, g.groupe_equipement, d.population,
       CASE WHEN n IS NULL THEN 0.0 ELSE cap END AS capacite_totale,
       CASE WHEN d.population <> 0
            THEN CASE WHEN n IS NULL THEN 0.0 ELSE cap END * 100000 / d.population END
         AS capacite_pour_100000
FROM d CROSS JOIN (SELECT DISTINCT groupe_equipement FROM e) g
LEFT JOIN (SELECT departement, groupe_equipement, count(*) AS n, sum(capinstot) AS cap
           FROM e GROUP BY ALL) s
  ON s.departement = code_dept AND s.groupe_equipement = g.groupe_equipement"""

FACILITY_DENSITY_BY_COMMUNE_SQL = WITH_CURATED + f"""
SELECT c.code_insee, c.nom_commune, c.code_insee[1:2] AS departement,
       coalesce(n, 0) AS nb_etablissements, c.population,
       CASE WHEN c.population > 0
            THEN ((200 * coalesce(n, 0) * 100000 + c.population) // (2 * c.population)) / 100.0
       END AS etablissements_pour_100000
FROM communes_c c
LEFT JOIN (SELECT code_insee, count(*) AS n FROM f GROUP BY 1) s USING (code_insee)
WHERE c.code_insee[1:2] IN ({REGION_LIST})"""


def _date_sql(column: str) -> str:
    text = trim_sql(column)
    return f"""coalesce(
        CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({text} AS DATE) END,
        CASE WHEN regexp_full_match({text}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
             THEN CAST(try_strptime({text}, '%d/%m/%Y') AS DATE) END)"""


# Every day is looked at on its own: it belongs to a gap if no authorisation covers it.
AUTHORISATION_GAPS_SQL = WITH_CURATED + f""", p AS (
  SELECT DISTINCT {pad_sql('nofinesset', 9)} AS nofinesset, activite, {_date_sql('dateautor')} AS debut,
         CASE WHEN datefin IS NULL THEN DATE '9999-01-01' ELSE {_date_sql('datefin')} END AS fin
  FROM registre_soins),
valid AS (SELECT * FROM p WHERE fin >= debut AND nofinesset IN (SELECT nofinesset FROM f)),
days AS (
  SELECT nofinesset, activite, CAST(unnest(generate_series(min(debut), DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS day
  FROM valid GROUP BY 1, 2 HAVING min(debut) <= DATE '2026-06-30'),
bare AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY nofinesset, activite ORDER BY day) AS INTEGER) AS island
  FROM days d WHERE NOT EXISTS (
    SELECT 1 FROM valid v WHERE v.nofinesset = d.nofinesset AND v.activite = d.activite AND d.day BETWEEN v.debut AND v.fin))
SELECT nofinesset, activite, min(day) AS debut, max(day) AS fin, count(*) AS jours, max(day) = DATE '2026-06-30' AS en_cours
FROM bare GROUP BY nofinesset, activite, island"""
