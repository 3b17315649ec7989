"""Authorisation audits, statistics kept over deliveries, and name search, on small made-up rows and
against plain computations."""

from __future__ import annotations

import datetime

import pytest

import compare
from conftest import data_dir
from caremap.functions.text import fold_text
from caremap.operators.asof import versions_in_force
from caremap.plans import authorisations, name_search, planning, planning_sql
from caremap.plans.curate import Curated
from caremap.session import scratch_path
from caremap.sources import registry


@pytest.fixture(scope="module")
def odd(spark):
    return Curated.from_folder(spark, data_dir("odd"))


def test_version_in_force_equals_a_loop_over_versions(spark):
    days = [datetime.date(2020, 1, 1) + datetime.timedelta(d) for d in range(60)]
    versions = [("a", days[10], "v2"), ("a", days[10], "v1"), ("a", days[30], "v3"), ("b", days[5], "w"), ("a", None, "v0")]
    events = [(k, d) for k in "abc" for d in [None, *days] for _ in range(2)]
    got = versions_in_force(spark.createDataFrame(events, "k string, day date"),
                            spark.createDataFrame(versions, "k string, day date, version string"), "k").collect()
    expected = {}
    for key, day in set(events):
        known = sorted((d, v) for k, d, v in versions if k == key and d)
        if day and known:
            start = max((d for d, _ in known if d <= day), default=known[0][0])
            expected[key, day] = min(v for d, v in known if d == start)
    assert {(r.k, r.day): r.version for r in got} == expected and len(got) == len(expected)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_gaps_equal_a_look_at_every_day(spark, duck, folder):
    got = authorisations.authorisation_gaps(Curated.from_folder(spark, data_dir(folder)))
    assert compare.diff(got, duck(folder), planning_sql.AUTHORISATION_GAPS_SQL) == ""


def test_misspelt_names_are_found_as_by_comparing_all(spark, odd):
    versions = planning.latest_facility_versions(odd.raw_facilities, odd.raw_communes)
    path, searches = scratch_path(spark, "names"), ["pharmcie les tileuls", "EHPAD  les GLICINES", "", "x", "EHPAD  les GLICINES", "de la"]
    name_search.build_name_index(versions, path)
    got = {(r.recherche, r.rang): (r.nofinesset, round(r.similarite, 9)) for r in name_search.search_names(spark, path, searches).collect()}

    def triples(folded: str) -> set[str]:
        return {f" {folded} "[k : k + 3] for k in range(len(folded))}

    names = {r.nofinesset: triples(r.name) for r in versions.select("nofinesset", fold_text("rs").alias("name")).collect()}
    folded = {r.s: r.name for r in spark.createDataFrame([(s,) for s in searches], "s string").select("s", fold_text("s").alias("name")).collect()}
    expected = {}
    for search in set(searches):
        asked = triples(folded[search])
        scores = sorted((-len(asked & held) / len(asked | held), i) for i, held in names.items() if asked & held)[:10]
        expected |= {(search, k): (i, round(-s, 9)) for k, (s, i) in enumerate(scores, 1)}
    assert got == expected


def test_search_reads_only_its_triples(spark, odd):
    path = scratch_path(spark, "names")
    name_search.build_name_index(odd.facilities, path)
    plan = name_search.search_names(spark, path, ["cèdre"])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(triple" in plan


def test_holders_of_a_hand_written_history(spark):
    """Two owners and two authorisations made up for the test, one granted before the first version."""
    columns = planning.R.FACILITY_COLUMNS
    row = lambda **v: tuple(v.get(c) for c in (*columns, "datemaj"))
    history = spark.createDataFrame(
        [row(nofinesset="90000001", nofinessej="old", rs="A", departement="9", datemaj="2010-01-01"),
         row(nofinesset="090000001", nofinessej="new", rs="B", departement="09", datemaj="2020-01-01")],
        ", ".join(f"{c} string" for c in (*columns, "datemaj")))
    granted = spark.createDataFrame([("090000001", "1", "1", "1", n, d) for n, d in (("a", "2005-01-01"), ("b", "2020-01-01"), ("c", "n/a"))],
                                    "nofinesset string, activite string, modalite string, forme string, noautor string, dateautor string")
    got = {r.noautor: (r.nofinessej, r.rs, r.titulaire_change) for r in authorisations.authorisation_holders(granted, history).collect()}
    assert got == {"a": ("old", "A", True), "b": ("new", "B", False)}
