"""Each folder-level job against its reference SQL, run by DuckDB over the
same raw tables; rows are compared as multisets (and in order where the job
promises one)."""

from __future__ import annotations

import pytest

import compare
from conftest import data_dir
from caremap.plans import  curate, statistics
from caremap.plans import curated_sql, statistics_sql as S

ORDERED = {"list_departments": (curate.list_departments, curated_sql.LIST_DEPARTMENTS_SQL)}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_list_departments_in_order(spark, duck, folder):
    job, sql = ORDERED["list_departments"]
    assert compare.ordered_diff(job(spark, data_dir(folder)), duck(folder), sql) == ""


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approximate_counts_are_close(spark, duck, folder):
    got = statistics.approx_facilities_with_care_job(spark, data_dir(folder)).collect()[0][0]
    exact = duck(folder).execute(S.FACILITIES_WITH_CARE_SQL).fetchone()[0]
    assert abs(got - exact) <= 0.05 * exact
    reach = {r["departement"]: r for r in
             statistics.approx_department_reach_job(spark, data_dir(folder)).collect()}
    exact_rows = duck(folder).execute(S.DEPARTMENT_STATS_SQL).fetchall()
    for row in exact_rows:
        r = reach[row[0]]
        assert r["nb_etablissements"] == row[2]
        assert abs(r["nb_avec_equipements"] - row[3]) <= 0.05 * row[3]
        assert abs(r["nb_avec_soins"] - row[4]) <= 0.05 * row[4]
