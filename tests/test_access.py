"""Nearest-facility search against a comparison of all pairs."""

from __future__ import annotations

import math
import random

import pytest

import compare
from conftest import data_dir
from caremap.operators.nearest import nearest_points
from caremap.plans import access, access_sql
from caremap.plans.curate import Curated


def kilometres(a: tuple[float, float], b: tuple[float, float]) -> float:
    (x, p), (y, q) = ([math.radians(v) for v in point] for point in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1, math.sqrt(h)))


def test_far_points_ties_and_the_date_line(spark):
    rng = random.Random(1)
    near = lambda: (2 + rng.random(), 43 + rng.random())
    origins = {f"o{k}": near() for k in range(25)} | {"pole": (10.0, 89.9), "line": (179.99, 0.0), "far": (-70.0, -40.0)}
    points = [("common", f"c{k:03}", near()) for k in range(300)]
    points += [("common", "b-same", points[0][2]), ("common", "z-same", points[0][2])]
    points += [("rare", "r2", (-179.99, 0.1)), ("rare", "r1", (2.5, 43.5)), ("single", "s", (-150.0, 70.0))]
    rows = [(g, i, *p) for g, i, p in points] + [("none", "n", None, 43.0), ("none", "m", 2.0, None)]
    got = nearest_points(
        spark.createDataFrame([(o, *p) for o, p in origins.items()] + [("nowhere", None, 1.0)], "origin string, longitude double, latitude double"),
        spark.createDataFrame(rows, "group string, id string, longitude double, latitude double")).collect()
    expected = {(o, g): min((kilometres(p, q), i) for h, i, q in points if h == g) for o, p in origins.items() for g in ("common", "rare", "single")}
    assert {(r.origin, r.group): r.id for r in got} == {k: i for k, (_, i) in expected.items()}
    for row in got:
        assert row.distance_km == pytest.approx(expected[row.origin, row.group][0], abs=1e-6)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_nearest_facilities_equal_a_comparison_of_all_pairs(spark, duck, folder):
    got = access.nearest_facilities(Curated.from_folder(spark, data_dir(folder)))
    assert compare.diff(got, duck(folder), access_sql.NEAREST_FACILITIES_SQL) == ""
