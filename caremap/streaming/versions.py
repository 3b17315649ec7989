"""The latest version of every facility, kept current while facility files land.

The state is a table of raw versions, one per facility id. Each micro-batch
adds the latest version that it brought for each id, whatever an earlier batch
holds, so batches may come in any order, and be written again after a stop,
without changing the result. A version outside the region stays in the state:
it keeps an older version inside the region from coming back.

Batches are merged into one part now and then, so that reading the state costs
no more than MERGE_EVERY small parts and one large one. A part counts only
once it is written whole, and no part is ever changed by a later batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caremap import rules as R
from caremap.operators.relational import select_present
from caremap.plans.curate import FACILITY_REQUIRED
from caremap.plans.planning import latest_facility_versions, latest_version_rows
from caremap.sources.files import exists, list_folders
from caremap.streaming.ingest import FILES_PER_BATCH, _run_stream, staged_stream

#: Batches after which their versions are merged.
MERGE_EVERY = 16
VERSION_SCHEMA = ", ".join(f"{c} string" for c in (*R.FACILITY_COLUMNS, "datemaj"))


def _parts(spark: SparkSession, table: str, kind: str, below: int) -> list[tuple[int, str]]:
    """Number and path of all whole parts of a kind with a smaller number."""
    found = [(int(path.rsplit("-", 1)[1]), path) for path in list_folders(spark, table)
             if path.rsplit("/", 1)[1].startswith(kind)]
    return sorted((n, path) for n, path in found if n < below and exists(spark, f"{path}/_SUCCESS"))


def read_versions(spark: SparkSession, table: str, below: int = 2**63) -> DataFrame:
    """The latest raw version of every id among the batches with a smaller number."""
    merged = _parts(spark, table, "merged-", below)[-1:]
    since = merged[0][0] if merged else -1
    paths = [path for _, path in merged] + [path for n, path in _parts(spark, table, "batch-", below) if n > since]
    rows = spark.read.schema(VERSION_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], VERSION_SCHEMA)
    return latest_version_rows(rows)


def streaming_latest_facilities(spark: SparkSession, landing: str, communes: DataFrame, state: str,
                                max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Take in the files that landed since the last run and return the current facilities.

    The result equals ``latest_facility_versions`` over all landed rows.
    """
    rows = staged_stream(spark, landing, state, ("nofinesset", "datemaj", *FACILITY_REQUIRED),
                         max_files_per_trigger=max_files_per_trigger)
    table = f"{state.rstrip('/')}/versions"

    def each(batch: DataFrame, batch_id: int) -> None:
        present = select_present(batch, (*R.FACILITY_COLUMNS, "datemaj"))
        full = spark.createDataFrame([], VERSION_SCHEMA).unionByName(present, allowMissingColumns=True)
        latest_version_rows(full).write.mode("overwrite").parquet(f"{table}/batch-{batch_id}")
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            merged = read_versions(spark, table, batch_id + 1)
            merged.write.mode("overwrite").parquet(f"{table}/merged-{batch_id}")

    _run_stream(rows, each, f"{state.rstrip('/')}/checkpoint")
    return latest_facility_versions(read_versions(spark, table), communes)
