"""Readers for the raw Parquet inputs: the delivery log and the business tables.

Each reader takes the folder holding the inputs and returns a lazily scanned
DataFrame, so filters and projections applied later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.schemas import LOG_SCHEMA

LOG_TABLE = "ods_release_session"
USER_TABLE = "shop_user"
EMPLOYEE_TABLE = "employee"
SYNC_CONTROL_TABLE = "sync_control"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_log(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """The raw delivery log with its fixed schema (``bdp_day`` stays text).

    ``partitions`` deals the rows out anew, for a log stored in fewer row groups
    than the cluster has cores.
    """
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{data_dir.rstrip('/')}/{LOG_TABLE}.parquet")
    return log.repartition(partitions) if partitions else log


def read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, USER_TABLE)


def read_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, EMPLOYEE_TABLE)


def read_sync_control(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, SYNC_CONTROL_TABLE)
