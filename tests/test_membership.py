"""Rows that a later join drops are left out before they are shuffled."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from caremap.operators import relational
from caremap.operators.membership import possible_members, split_members
from caremap.operators.relational import distinct_rows, distinct_rows_by_hash
from caremap.plans import curate, planning, statistics


@pytest.mark.parametrize("n_ids", [0, 1, 3_000])
def test_members_stay_and_most_others_go(spark, n_ids):
    ids = spark.range(n_ids).select(F.col("id").cast("string").alias("id"))
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    kept = {r.key for r in possible_members(rows, F.col("key"), ids).collect()}
    assert {str(k) for k in range(n_ids)} <= kept
    assert len(kept) - n_ids < 2_000


@pytest.mark.parametrize("job", [
    curate.prepare_equipment_job,
    statistics.validation_report_job,
    statistics.equipment_group_stats_job,
    planning.department_group_capacity_job,
    statistics.equipment_capacity_matrix_job,
    statistics.top_equipment_groups_job,
])
def test_lines_without_a_facility_are_not_deduplicated(spark, job):
    plan = job(spark, data_dir("odd"))._jdf.queryExecution().optimizedPlan().toString()
    assert "getbit" in plan[plan.index("Aggregate"):]


@pytest.mark.parametrize("job", [
    statistics.validation_report_job,
    statistics.equipment_group_stats_job,
    planning.department_group_capacity_job,
    statistics.equipment_capacity_matrix_job,
    statistics.top_equipment_groups_job,
])
def test_statistics_deduplicate_lines_in_packed_form(spark, job):
    plan = job(spark, data_dir("odd"))._jdf.queryExecution().optimizedPlan().toString()
    keys = [line for line in plan.splitlines() if "Aggregate [" in line and "libde#" in line]
    assert keys and not any("libclient#" in line for line in keys)


def test_equipment_lines_are_deduplicated_in_packed_form(spark):
    line = ("310000001", "830", "Foyer", "5", "2020-01-01")
    lines = spark.createDataFrame([line, line, (*line[:4], None)],
                                  "nofinesset string, de string, libde string, capinstot string, dateautor string")
    cleaned = curate.clean_equipment(lines)
    assert [r.capinstot for r in cleaned.collect()] == [5.0, 5.0]
    plan = cleaned._jdf.queryExecution().optimizedPlan().toString()
    keys = [row for row in plan.splitlines() if "Aggregate [" in row]
    assert keys and not any("dateautor#" in row for row in keys)


def test_packed_rows_differ_wherever_rows_differ(spark):
    rows = [("1", "ab", "c"), ("1", "a", "bc"), ("1", "", None), ("1", None, ""), ("1", "", ""), ("2", "a", "bc")]
    df = spark.createDataFrame(rows + rows, "id string, x string, y string")
    assert sorted(r.id for r in distinct_rows(df, ["id"]).collect()) == ["1"] * 5 + ["2"]


def test_only_rows_that_may_repeat_are_compared(spark, monkeypatch):
    split = []
    monkeypatch.setattr(relational, "split_members", lambda *given: split.append(split_members(*given)) or split[-1])
    rows = [(str(i), None if i % 2 else "x") for i in range(1_000)] + [("7", None), ("8", "x"), ("8", "x")]
    df = spark.createDataFrame(rows, "id string, x string")
    assert sorted(r.id for r in distinct_rows_by_hash(df, ["id"]).collect()) == sorted(str(i) for i in range(1_000))
    compared, single = split[0]
    assert 5 <= compared.count() < 500 and compared.count() + single.count() == len(rows)
