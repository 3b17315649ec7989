"""Delimited sources and landing checks on files the tests write."""

from __future__ import annotations

import hashlib
import os
import tempfile

from caremap import rules as R
from caremap.sources.files import FileInfo

# Made-up registry lines for the test: a separator and doubled quotes inside
# quotes, a line break inside a quoted value, null tokens, leading zeros and
# surrounding spaces.
AWKWARD = (
    'nofinesset;rs;capinstot;note\n'
    '010000024;"Foyer; les ""Pins""";12.5;NA\n'
    '090000001; Maison  ;  7 ;"deux\nlignes"\n'
    '310000002;"";n/a;\n'
    '000000003;NULL;12,5;#N/A\n'
)


def write(folder: str, name: str, text: str, newline: str = "\n") -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text.replace("\n", newline))
    return path


def test_bounds_are_checked_before_rounding(spark):
    from pyspark.sql import functions as F
    from caremap.functions.geo import lambert93_to_wgs84, lambert93_to_wgs84_bounded
    point = spark.createDataFrame([(700000.0, 6600000.0)], "x double, y double")
    lat = point.select(lambert93_to_wgs84(F.col("x"), F.col("y"))[1]).first()[0]
    rounded = round(lat, 6)
    outside = (0.0, rounded) if lat > rounded else (rounded, 90.0)
    bounded = lambert93_to_wgs84_bounded(F.col("x"), F.col("y"), lat_range=outside)
    assert point.select(*bounded).first()[:] == (None, None)


def test_paths_become_addresses_that_other_libraries_know():
    address = lambda path: FileInfo(path, "", 0).uri
    assert address("s3a://bucket/a b/c") == "s3://bucket/a%20b/c"
    assert address("hdfs://host:8020/a b") == "hdfs://host:8020/a%20b"
    assert address("file:/a b/c") == address("/a b/c") == "file:///a%20b/c"
