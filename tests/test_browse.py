"""Listings, lookups and profiles against the reference SQL builders, plus
paging properties on small built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import compare
from conftest import data_dir
from caremap.operators.paging import check_page, page
from caremap.plans.curate import Curated


@pytest.fixture(scope="module")
def odd(spark):
    return Curated.from_folder(spark, data_dir("odd"))


IDS_SQL = ("SELECT nofinesset FROM registre_equip WHERE nofinesset LIKE '%3' "
           "UNION ALL SELECT NULL UNION ALL SELECT '1' UNION ALL SELECT '999999999'")


def requested(spark):
    # The equipment ids ending in 3, a null, a short id and an id absent from
    # every table.
    eq = spark.read.parquet(f"{data_dir('odd')}/registre_equip.parquet")
    extra = spark.createDataFrame([(None,), ("1",), ("999999999",)], "nofinesset string")
    return eq.select("nofinesset").where(F.col("nofinesset").endswith("3")).unionByName(extra)


def test_pages_are_disjoint_and_cover_everything(spark):
    rows = [(k % 3, None if k % 5 == 0 else f"v{k % 4}", k % 2) for k in range(47)]
    df = spark.createDataFrame(rows, "a int, b string, c int")
    seen = []
    for offset in range(0, 60, 10):
        seen += [tuple(r) for r in page(df, ("a",), 10, offset).collect()]
    assert sorted(seen, key=repr) == sorted(rows, key=repr)
    assert [tuple(r) for r in page(df, ("a",), 10, 20).collect()] == \
        [tuple(r) for r in page(df, ("a",), 10, 20).collect()]


@pytest.mark.parametrize("limit,offset", [(0, 0), (1001, 0), (10, -1), (True, 0), (1.5, 0)])
def test_bad_page_arguments(limit, offset):
    with pytest.raises(ValueError):
        check_page(limit, offset)
