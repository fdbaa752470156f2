"""Build a Spark session tuned for these jobs. The jobs also run on any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site costs several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # An experiment repeats a few hundred query stages, so their compiled code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "4000",
}
LOCAL_SETTINGS = {
    # Unix domain sockets avoid a delayed TCP ACK per Python task, but require short temporary paths.
    "spark.python.unix.domain.socket.enabled": "true",
    # Throughput matters more than GC pause times for batch jobs.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:+IgnoreUnrecognizedVMOptions",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("pigeonhole").config(map=DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if master.startswith("local[") else {}
        )
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        # Adaptive execution coalesces small partitions, so start with a high partition count on a cluster.
        cores = spark.sparkContext.defaultParallelism
        is_local = spark.sparkContext.master.startswith("local[")
        spark.conf.set(
            "spark.sql.shuffle.partitions", cores if is_local else max(4 * cores, 200)
        )
    return spark
