"""Reference SQL (DuckDB dialect) for the access jobs: every pair is compared."""

from __future__ import annotations

from caremap.functions.geo import EARTH_RADIUS_KM
from caremap.plans.curated_sql import REGION_LIST, WITH_CURATED


def distance_sql(lon_1: str, lat_1: str, lon_2: str, lat_2: str) -> str:
    return f"""2 * {EARTH_RADIUS_KM} * asin(sqrt(least(1.0,
        power(sin(radians({lat_2} - {lat_1}) / 2), 2)
        + cos(radians({lat_1})) * cos(radians({lat_2})) * power(sin(radians({lon_2} - {lon_1}) / 2), 2))))"""


NEAREST_FACILITIES_SQL = WITH_CURATED + f"""
SELECT code_insee, nom_commune, population, groupe, nofinesset, distance_km
FROM (SELECT c.code_insee, c.nom_commune, c.population, f.groupe, f.nofinesset,
             {distance_sql('c.longitude_commune', 'c.latitude_commune', 'f.longitude', 'f.latitude')} AS distance_km
      FROM communes_c c JOIN f ON f.longitude IS NOT NULL AND f.latitude IS NOT NULL
      WHERE c.code_insee[1:2] IN ({REGION_LIST})
        AND c.latitude_commune IS NOT NULL AND c.longitude_commune IS NOT NULL) x
QUALIFY row_number() OVER (PARTITION BY code_insee, groupe ORDER BY distance_km, nofinesset) = 1"""
