"""Search for facilities registered twice, against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from conftest import data_dir
from test_access import kilometres
from caremap.functions.text import fold_text
from caremap.plans.duplicates import duplicate_registrations
from caremap.plans.planning import latest_facility_versions_job

COLUMNS = "nofinesset string, code_insee string, groupe string, rs string, numvoie string, voie string, longitude double, latitude double"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def match(a, b) -> bool:
    if None in (a.code_insee, a.groupe) or (a.code_insee, a.groupe) != (b.code_insee, b.groupe) or not a.name or not b.name:
        return False
    address = None not in (a.numvoie, a.voie) and (a.numvoie, a.voie) == (b.numvoie, b.voie)
    located = None not in (a.longitude, a.latitude, b.longitude, b.latitude)
    near = located and kilometres((a.longitude, a.latitude), (b.longitude, b.latitude)) <= 0.1
    return (address or near) and 20 * edits(a.name, b.name) <= 3 * max(len(a.name), len(b.name))


def all_pairs(facilities) -> dict[str, tuple[str, int]]:
    rows = facilities.withColumn("name", fold_text("rs")).collect()
    root = {r.nofinesset: r.nofinesset for r in rows}
    for k, a in enumerate(rows):
        for b in rows[:k]:
            if root[a.nofinesset] != root[b.nofinesset] and match(a, b):
                low, high = sorted((root[a.nofinesset], root[b.nofinesset]))
                root = {i: low if r == high else r for i, r in root.items()}
    sizes = Counter(root.values())
    return {i: (r, sizes[r]) for i, r in root.items() if sizes[r] > 1}


def found(facilities) -> dict[str, tuple[str, int]]:
    rows = duplicate_registrations(facilities).collect()
    assert len(rows) == len({r.nofinesset for r in rows})
    return {r.nofinesset: (r.id_groupe, r.nb_membres) for r in rows}


def test_misspelt_names_equal_a_comparison_of_all_pairs(spark):
    # Invented names, misspelt up to and beyond what still counts as similar.
    rng = random.Random(5)
    names = ["Résidence du Vieux Moulin", "aaaaaaaaaaaaaa", "SSIAD", "Le Clos", "Foyer de vie les Hauts de la Garonne et du Lac"]
    rows = [("none", "31555", "g", None, "1", "rue", 1.0, 43.0), ("empty", "31555", "g", " ", "1", "rue", 1.0, 43.0),
            ("nowhere", "31555", "g", "SSIAD", "1", None, None, 43.0), ("nowhere2", "31555", "g", "SSIAD", "1", None, None, 43.0),
            ("unplaced", None, "g", "SSIAD", "1", "rue", 1.0, 43.0), ("unplaced2", None, "g", "SSIAD", "1", "rue", 1.0, 43.0)]
    for k in range(260):
        name = list(rng.choice(names))
        for _ in range(rng.choice([0, 0, 1, 2, 3, 5, 7])):
            at = rng.randrange(len(name))
            name[at : at + rng.randrange(2)] = rng.choice(["", "x", "É", "a"])
        street = rng.choice([("1", "rue"), ("2", "rue"), (None, "rue"), (None, None)])
        place = rng.choice([(1 + rng.random() / 200, 43 + rng.random() / 200), (None, None)])
        rows.append((f"{k:03}", rng.choice(["31555", "31001"]), "g", "".join(name), *street, *place))
    facilities = spark.createDataFrame(rows, COLUMNS)
    expected = all_pairs(facilities)
    assert len(expected) > 50 and len({g for g, _ in expected.values()}) > 10
    assert found(facilities) == expected


def test_current_facilities_with_misspelt_copies(spark):
    current = latest_facility_versions_job(spark, data_dir("odd"))
    copies = current.withColumns({"nofinesset": F.concat(F.lit("D"), "nofinesset"), "rs": F.expr("concat(substring(rs, 1, 1), substring(rs, 3))")})
    both = current.unionByName(copies)
    expected = all_pairs(both)
    assert expected and found(both) == expected


def test_no_facilities(spark):
    assert found(spark.createDataFrame([], COLUMNS)) == {}


def test_positions_are_converted_once(spark):
    converted = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def convert(x):
        converted.add(1)
        return x

    rows = [(f"{k:03}", "31555", "g", "SSIAD", None, None, 1.0 + k, 43.0) for k in range(20)]
    facilities = spark.createDataFrame(rows, COLUMNS).withColumn("longitude", convert("longitude"))
    assert found(facilities) == {}
    assert converted.value == len(rows)
