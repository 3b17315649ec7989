"""Column functions against plain-Python versions on small built rows."""

from __future__ import annotations

import math
import random
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from caremap import rules as R
from caremap.functions import classify, codes, geo, patterns, text

ODD_LABELS = [
    None, "", "   ", "EHPAD", "Établissement d'Hébergement pour Personnes Âgées",
    "  Maison   de\tretraite  ", "cœur", "Æther", "ﬁnal ½ …", "Straße", "naïve café",
    "école", "日本語 texte", "emoji 🙂 ok", "ÉÈÊË", " espace insécable",
    "x\x1fy", "I.M.E.", "l'ime", "ſ", "ｆｕｌｌ", "Ⅻ", "º", "⁵",
]


def py_fold(s):
    if s is None:
        return ""
    t = unicodedata.normalize("NFKD", s).encode("ascii", "ignore").decode("ascii")
    return " ".join(t.split()).lower()


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_fold_text_matches_unicode_decomposition(spark):
    df = one_column(spark, ODD_LABELS)
    got = [r[0] for r in df.select(text.fold_text("v")).collect()]
    assert got == [py_fold(v) for v in ODD_LABELS]


def test_fold_text_random_code_points(spark):
    rng = random.Random(7)
    pool = [chr(c) for c in range(0x20, 0x3000) if not 0xD800 <= c <= 0xDFFF]
    values = ["".join(rng.choice(pool) for _ in range(rng.randint(0, 12))) for _ in range(400)]
    df = one_column(spark, values)
    got = [r[0] for r in df.select(text.fold_text("v")).collect()]
    assert got == [py_fold(v) for v in values]


def test_pad_code_never_cuts(spark):
    values = [None, "", "1", "12345", "123456789", "1234567890", " 7"]
    got = [r[0] for r in one_column(spark, values).select(codes.pad_code("v", 9)).collect()]
    assert got == [None if v is None else v.rjust(9, "0") for v in values]


def test_normalize_department(spark):
    values = ["9", "066", "971", "", " 31 ", "2A", None]
    got = [r[0] for r in one_column(spark, values).select(
        codes.normalize_department("v")).collect()]
    assert got == ["09", "06", "97", "00", "31", "2A", None]


def py_decimal(s):
    if s is None:
        return None
    t = s.strip(" \t\n\x0b\f\r\x1c\x1d\x1e\x1f")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    return float(t)


def test_parse_decimal_plain_numbers_only(spark):
    values = [None, "", "12", " 12.5 ", "12,5", "n/a", "1d", "NaN", "Infinity", "-0.5", ".5",
              "5.", "1e3", "+7", "1_000", "0x10", "\t3\n"]
    got = [r[0] for r in one_column(spark, values).select(codes.parse_decimal("v")).collect()]
    assert got == [py_decimal(v) for v in values]


def test_whole_and_commune_numbers(spark):
    values = ["5", "5.0", "005", "12.5", "n/a", "", None, "1234"]
    df = one_column(spark, values).select(codes.whole_number("v"), codes.commune_number("v"))
    got = [tuple(r) for r in df.collect()]
    assert got == [(5, "005"), (5, "005"), (5, "005"), (None, None), (None, None),
                   (None, None), (None, None), (1234, "1234")]


def test_keyword_classifier_first_rule_wins(spark):
    rules = (("A", ("alpha", "al.")), ("B", ("beta", "alpha beta")), ("C", ("",)))
    values = [None, "alpha beta", "beta", "al.x", "alx", "gamma"]
    df = one_column(spark, values).select(classify.keyword_classifier(F.col("v"), rules[:2]))
    assert [r[0] for r in df.collect()] == [R.FALLBACK_GROUP, "A", "B", "A",
                                            R.FALLBACK_GROUP, R.FALLBACK_GROUP]


def py_classify(s, rules):
    if s is None:
        return R.FALLBACK_GROUP
    for label, kws in rules:
        if any(k in s for k in kws):
            return label
    return R.FALLBACK_GROUP


def test_equipment_classifier_on_folded_labels(spark):
    df = one_column(spark, ODD_LABELS)
    got = [r[0] for r in classify.classify_folded(df, "v", "g").select("g").collect()]
    assert got == [py_classify(py_fold(v), R.EQUIPMENT_RULES) for v in ODD_LABELS]


def test_activity_and_facility_classifiers_lower_case(spark):
    values = ODD_LABELS + ["Chirurgie cardiaque", "SOINS DE SUITE", "Greffe rénale"]
    df = one_column(spark, values)
    got = [tuple(r) for r in df.select(classify.classify_activity("v"),
                                       classify.classify_facility("v")).collect()]
    want = [(py_classify(None if v is None else v.lower(), R.ACTIVITY_RULES),
             py_classify(None if v is None else v.lower(), R.FACILITY_RULES)) for v in values]
    assert got == want


def test_lambert93_origin_and_round_trip(spark):
    rng = random.Random(3)
    pts = [(3.0, 46.5)] + [(rng.uniform(-5, 9.5), rng.uniform(41.5, 51)) for _ in range(300)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    x, y = geo.wgs84_to_lambert93(F.col("lon"), F.col("lat"))
    proj = df.select("lon", "lat", x.alias("x"), y.alias("y"))
    lon, lat = geo.lambert93_to_wgs84(F.col("x"), F.col("y"))
    rows = proj.select("lon", "lat", "x", "y", lon.alias("lon2"), lat.alias("lat2")).collect()
    assert rows[0]["x"] == pytest.approx(geo.FALSE_EASTING, abs=1e-6)
    assert rows[0]["y"] == pytest.approx(geo.FALSE_NORTHING, abs=1e-6)
    for r in rows:
        assert r["lon2"] == pytest.approx(r["lon"], abs=1e-9)
        assert r["lat2"] == pytest.approx(r["lat"], abs=1e-9)


def test_lambert93_missing_or_zero_gives_null(spark):
    df = spark.createDataFrame([(None, 6600000.0), (0.0, 6600000.0), (700000.0, 0.0)],
                               "x double, y double")
    lon, lat = geo.lambert93_to_wgs84(F.col("x"), F.col("y"))
    assert [tuple(r) for r in df.select(lon, lat).collect()] == [(None, None)] * 3


def test_bounded_conversion_nulls_points_outside_the_box(spark):
    df = spark.createDataFrame([(700000.0, 6600000.0), (700000.0, 9000000.0)],
                               "x double, y double")
    lon, lat = geo.lambert93_to_wgs84_bounded(F.col("x"), F.col("y"))
    assert [tuple(r) for r in df.select(lon, lat).collect()] == [(3.0, 46.5), (None, None)]


def py_like(value, pattern):
    if value is None:
        return None
    rx = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in pattern)
    return re.fullmatch(rx, value.translate(str.maketrans(
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")), re.S) is not None


@pytest.mark.parametrize("needle", ["foyer", "FOY", "é", "É", "a_b", "50%", "c\\d", "o"])
def test_contains_like(spark, needle):
    values = [None, "", "FOYER d'accueil", "Foyer", "éco", "École", "a-b", "axb", "ab",
              "50% off", "5 off", "c\\d", "cd", "Ö"]
    got = [r[0] for r in one_column(spark, values).select(
        patterns.contains_like(F.col("v"), needle)).collect()]
    lowered = needle.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                             "abcdefghijklmnopqrstuvwxyz"))
    assert got == [py_like(v, "%" + lowered + "%") for v in values]


def test_fold_text_every_multi_character_fold(spark):
    _, _, multi = text.fold_tables()
    values = list(multi) + ["x" + "".join(multi) + " y"]
    got = [r[0] for r in one_column(spark, values).select(text.fold_text("v")).collect()]
    assert got == [py_fold(v) for v in values]
