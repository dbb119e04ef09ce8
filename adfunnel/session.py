"""Session settings for the funnel jobs.

The jobs rely on the adaptive planner rather than fixed shuffle widths: AQE
coalesces small shuffle partitions, splits skewed ones (a zeroed ad id holds a
tenth of the log) and turns joins into broadcasts only after it has measured
the smaller side at run time; broadcasts from static estimates are off.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every funnel session should carry.  Times are epoch milliseconds
# read as UTC; day strings are UTC days.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # No broadcast from static size estimates (compressed Parquet sizes say
    # little about memory); AQE still broadcasts a side whose measured
    # shuffle output is below its own threshold.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.ui.enabled": "false",
}


def build_session(
    warehouse: str, master: str | None = None, app_name: str = "adfunnel", **conf: str
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf``.

    ``warehouse`` is the folder for all tables; on a cluster every node must reach it.
    Keys in ``conf`` use underscores for dots, e.g. ``spark_sql_shuffle_partitions="64"``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = RECOMMENDED_CONF | {"spark.sql.warehouse.dir": warehouse}
    settings.update({k.replace("_", "."): v for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """The folder that the session names for its tables."""
    return spark.conf.get("spark.sql.warehouse.dir")
