"""Reference SQL (DuckDB dialect) builders for listings and lookups."""

from __future__ import annotations

from caremap.plans.curated_sql import WITH_CURATED, q
from caremap.plans.curate import (CURATED_ACTIVITY_COLUMNS, CURATED_EQUIPMENT_COLUMNS,
                                  CURATED_FACILITY_COLUMNS)
from caremap.plans.browse import LIST_FACILITY_COLUMNS


def _where(conds: list[str]) -> str:
    return " AND ".join(conds) if conds else "TRUE"


def _order(leading: tuple[str, ...], columns: tuple[str, ...]) -> str:
    rest = [c for c in columns if c not in leading]
    return ", ".join(f"{c} ASC NULLS FIRST" for c in list(leading) + rest)


def _dept(value: str | None) -> list[str]:
    return [f"departement = {q(str(value).rjust(2, '0'))}"] if value not in (None, "") else []


def _eq(column: str, value: str | None) -> list[str]:
    return [f"{column} = {q(value)}"] if value not in (None, "") else []


def list_facilities_sql(departement=None, commune=None, groupe=None, limit=100, offset=0) -> str:
    conds = _dept(departement) + _eq("nom_commune", commune) + _eq("groupe", groupe)
    return (WITH_CURATED + f"SELECT {', '.join(LIST_FACILITY_COLUMNS)} FROM f WHERE {_where(conds)} "
            f"ORDER BY {_order(('departement', 'nofinesset'), LIST_FACILITY_COLUMNS)} "
            f"LIMIT {limit} OFFSET {offset}")


def search_facilities_sql(departement=None, categorie=None, avec_coordonnees=None,
                          limit=100, offset=0) -> str:
    conds = _dept(departement)
    if categorie not in (None, ""):
        pattern = "%" + categorie.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                                          "abcdefghijklmnopqrstuvwxyz")) + "%"
        folded = ("translate(libcategetab, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', "
                  "'abcdefghijklmnopqrstuvwxyz')")
        conds.append(f"{folded} LIKE {q(pattern)}")
    if avec_coordonnees is True:
        conds.append("latitude IS NOT NULL AND longitude IS NOT NULL")
    elif avec_coordonnees is False:
        conds.append("(latitude IS NULL OR longitude IS NULL)")
    return (WITH_CURATED + f"SELECT * FROM f WHERE {_where(conds)} "
            f"ORDER BY {_order(('departement', 'nofinesset'), CURATED_FACILITY_COLUMNS)} "
            f"LIMIT {limit} OFFSET {offset}")


def list_equipment_sql(departement=None, groupe=None, limit=100, offset=0) -> str:
    conds = _dept(departement) + _eq("groupe_equipement", groupe)
    return (WITH_CURATED + f"SELECT * FROM e WHERE {_where(conds)} "
            f"ORDER BY {_order(('departement',), CURATED_EQUIPMENT_COLUMNS)} "
            f"LIMIT {limit} OFFSET {offset}")


def list_activities_sql(departement=None, groupe=None, limit=100, offset=0) -> str:
    conds = _dept(departement) + _eq("groupe_activites", groupe)
    return (WITH_CURATED + f"SELECT * FROM a WHERE {_where(conds)} "
            f"ORDER BY {_order(('departement',), CURATED_ACTIVITY_COLUMNS)} "
            f"LIMIT {limit} OFFSET {offset}")


def _ids_cte(ids_sql: str) -> str:
    return (f", ids AS (SELECT DISTINCT CASE WHEN length(nofinesset) >= 9 THEN nofinesset "
            f"ELSE lpad(nofinesset, 9, '0') END AS nofinesset FROM ({ids_sql}) r "
            f"WHERE nofinesset IS NOT NULL) ")


def lookup_sql(table: str, ids_sql: str) -> str:
    """Rows of curated table ``f``, ``e`` or ``a`` whose id is requested;
    ``ids_sql`` returns a column ``nofinesset``."""
    return (WITH_CURATED + _ids_cte(ids_sql) +
            f"SELECT * FROM {table} WHERE nofinesset IN (SELECT nofinesset FROM ids)")


def _profile_sql(where: str) -> str:
    return f"""
, versions AS (SELECT nofinesset, count(*) AS k FROM f GROUP BY 1),
eq AS (SELECT e.nofinesset, list({{'libde': libde, 'libta': libta, 'libclient': libclient,
                 'groupe_equipement': groupe_equipement}}
                 ORDER BY libde NULLS FIRST, libta NULLS FIRST, libclient NULLS FIRST,
                 groupe_equipement NULLS FIRST) AS items FROM e GROUP BY 1),
ac AS (SELECT a.nofinesset, list({{'libactivite': libactivite, 'libmodalite': libmodalite}}
                 ORDER BY libactivite NULLS FIRST, libmodalite NULLS FIRST) AS items
       FROM a GROUP BY 1)
SELECT b.*, coalesce(eq.items, []) AS equipements, coalesce(ac.items, []) AS activites,
       len(coalesce(eq.items, [])) > 0 AS a_equipements, len(coalesce(ac.items, [])) > 0 AS a_activites
FROM (SELECT DISTINCT nofinesset, rs, rslongue, departement, numvoie, typvoie, voie, libdepartement,
             libcategetab, groupe, longitude, latitude, nom_commune, population FROM f {where}) b
LEFT JOIN eq ON eq.nofinesset = b.nofinesset LEFT JOIN ac ON ac.nofinesset = b.nofinesset"""


FACILITY_DETAIL_SQL = WITH_CURATED + _profile_sql("")


def facility_detail_lookup_sql(ids_sql: str) -> str:
    return WITH_CURATED + _ids_cte(ids_sql) + _profile_sql(
        "WHERE nofinesset IN (SELECT nofinesset FROM ids)")
