"""SparkSession creation and configuration for the library's jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of each expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# These apply unless the cluster or the caller sets them.
_SQL_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Only affects timezone-aware trip start timestamps.
    "spark.sql.session.timeZone": "UTC",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``defaults`` that are not explicitly set in the session config."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("curbcount")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    defaults = dict(_SQL_DEFAULTS)
    if is_local(
        spark
    ):  # Limit partitions, as every streaming micro-batch commits state for each one.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in get_unset_defaults(spark, defaults).items():
        spark.conf.set(key, value)
    return spark
