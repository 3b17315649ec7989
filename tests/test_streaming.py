"""Streaming ingest against the batch curation of the same landed rows."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest

import compare
from conftest import data_dir
from caremap.plans.planning import latest_facility_versions
from caremap.sources import registry
from caremap.streaming import versions


def same_rows(a, b) -> bool:
    return compare.spark_rows(a) == compare.spark_rows(b)


def facility_file(folder: str, name: str, rows: list[dict], columns: list[str]) -> None:
    with open(os.path.join(folder, name), "w") as fh:
        fh.write("\n".join([";".join(columns)] + [";".join(r.get(c, "") for c in columns) for r in rows]) + "\n")


@pytest.mark.parametrize("backwards", [False, True])
def test_latest_facilities_stay_current_in_any_order(spark, monkeypatch, backwards):
    """Facilities made up for the test: one moves away, one gets an older version late, one repeats."""
    monkeypatch.setattr(versions, "MERGE_EVERY", 2)
    columns = ["nofinesset", "nofinessej", "rs", "departement", "commune", "coordxet", "coordyet", "datemaj"]
    row = lambda i, rs, dep, date: {"nofinesset": i, "rs": rs, "departement": dep, "commune": "1", "datemaj": date}
    files = [
        [row("310000001", "stays", "31", "2020-01-01"), row("310000002", "moves", "31", "2020-01-01")],
        [row("310000002", "moved", "75", "2022-01-01"), row("90000003", "new", "9", "2021-01-01")],
        [row("310000002", "late", "31", "2021-01-01"), row("310000001", "old", "31", "not a date")],
        [row("090000003", "newer", "09", "2023-01-01"), row("310000001", "stays", "31", "2020-01-01")],
        [row("310000001", "a tie", "31", "2020-01-01")]]
    landing, state = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="state-")
    communes = registry.read_communes(spark, data_dir("odd"))
    for k, rows in enumerate(reversed(files) if backwards else files):
        # From the third file on, columns come in another order with one more.
        facility_file(landing, f"{k}.csv", rows, columns if k < 2 else ["added", *reversed(columns)])
        got = {r.nofinesset: r.rs for r in versions.streaming_latest_facilities(spark, landing, communes, state).collect()}
    assert got == {"310000001": "a tie", "090000003": "newer"}
