"""SparkSession creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    # A release compiles a few hundred classes, which would thrash the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each expression triples the time taken to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_SETTINGS = {
    _STATE_STORE_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_stream_start_lock = Lock()

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str | None = None, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The settings do not affect results, so any session works."""
    builder = SparkSession.builder.appName("meritflow")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store instead of the heap for streams started in this context.

    A stream copies the configuration on startup, so the session's settings are restored on exit.
    Settings already configured on the session are not overridden.
    """
    with _stream_start_lock:
        added_keys = [
            key for key in _ROCKSDB_STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in added_keys:
            spark.conf.set(key, _ROCKSDB_STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in added_keys:
                spark.conf.unset(key)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action in this context finishes.

    Otherwise they remain until JVM garbage collection, so a multi-step job needs disk space for
    all of its shuffles at once. Avoid collecting a DataFrame that shuffles more than once in this
    context. An existing session setting is not overridden.
    """
    was_unset = spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
    if was_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_KEY)
