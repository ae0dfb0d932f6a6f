"""Spark session setup for the CLI and tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs add no JARs, and artifact isolation makes every task repeat code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Folds and candidate models repeatedly run the same few query plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for each column expression is slow on tables with hundreds of columns.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    app_name: str = "tabrisk", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving master, memory and shuffle partitions to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def local_session(cores: int | str = "*", memory: str = "12g") -> SparkSession:
    """Get or create a local-mode session for tests and experiments."""
    spark = get_session(
        settings={
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.broadcast.blockSize": "512k",
            "spark.python.unix.domain.socket.enabled": "true",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
