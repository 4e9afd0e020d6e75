"""Spark session configuration tuned for these jobs. Results are the same on any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    # One measure run generates more classes than the default codegen cache of 100 holds. A larger
    # cache, with class names independent of stage order, lets later jobs reuse the compiled classes.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_CONFIG_LOCK = RLock()


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session or create one. The master and resource settings are left to ``spark-submit``."""
    settings = {
        "spark.app.name": "aftercare",
        **RECOMMENDED_CONFIG,
        **(overrides or {}),
    }
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.config(map=settings).getOrCreate()
    )


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with config overrides that are isolated from jobs in other threads."""
    session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings inside a ``with`` block and restore them on exit."""
    with _CONFIG_LOCK:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
