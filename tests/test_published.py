"""Published tables answer as the raw registry does, and are updated by key."""

from __future__ import annotations

import pytest

import compare
from caremap.plans import planning


def test_changes_between_deliveries(spark):
    schema = "nofinesset string, departement string, voie string, rs string, datemaj date"
    old = spark.createDataFrame([("1", "09", None, "a", None), ("2", "31", "x", "b", None), ("3", "31", "x", "c", None)], schema)
    new = spark.createDataFrame([("2", "31", None, "B", None), ("3", "31", "x", "c", None), ("4", "34", "x", "d", None)], schema)
    got = sorted(tuple(r) for r in planning.registry_changes(old, new).collect())
    assert got == [("1", "removed", [], "09"), ("2", "changed", ["rs", "voie"], "31"), ("4", "added", [], "34")]
    assert planning.registry_changes(new, new).count() == 0
