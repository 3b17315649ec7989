"""Raw registry tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FACILITIES = "registre_etab"
ACTIVITIES = "registre_soins"
EQUIPMENT = "registre_equip"
COMMUNES = "ref_communes"
RAW_TABLES = (FACILITIES, ACTIVITIES, EQUIPMENT, COMMUNES)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table; every column is nullable text."""
    return spark.read.parquet(table_path(folder, name))


def read_facilities(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FACILITIES)


def read_activities(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ACTIVITIES)


def read_equipment(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EQUIPMENT)


def read_communes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, COMMUNES)
