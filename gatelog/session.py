"""Spark session configuration and shared storage for intermediate data."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Event dates are in UTC.
REQUIRED_SETTINGS = {"spark.sql.session.timeZone": "UTC"}

# Applied to any session that leaves them unset.
DEFAULT_SETTINGS = {
    # The JIT skips methods over 8,000 bytes, a limit whole-stage codegen exceeds on wide rows.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Python workers use memory outside the executor heap, so keep Arrow batches small.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # JSON objects may contain duplicate keys; keep the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # A week of streaming state does not fit on the heap.
    STATE_STORE_SETTING: ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for progress reports adds a lookup before every write and delete.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Avoid preallocating megabytes of local disk per state store and partition, regardless of size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Delete shuffle files as soon as a step ends instead of waiting for garbage collection.
_RELEASE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# For each overridden setting: the original value under None, then the active overrides in order.
_changed_settings: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_settings_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings. `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("gatelog")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Apply the required settings and any unset defaults. Called by every reader and table."""
    unset = {
        k: v for k, v in DEFAULT_SETTINGS.items() if spark.conf.get(k, None) is None
    }
    for name, value in {**unset, **REQUIRED_SETTINGS}.items():
        spark.conf.set(name, value)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override settings. When contexts overlap, the most recent takes precedence."""
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(_session_setting(spark, name, value))
        yield


@contextmanager
def _session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    token, key = object(), (spark, name)
    with _settings_lock:
        values = _changed_settings.get(key) or {None: spark.conf.get(name, None)}
        spark.conf.set(name, value)
        values[token], _changed_settings[key] = value, values
    try:
        yield
    finally:
        with _settings_lock:
            del values[token]
            if len(values) == 1:
                del _changed_settings[key]
            if (effective_value := next(reversed(values.values()))) is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, effective_value)


def is_local_session(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local_session(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="gatelog-"))
    return context.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/gatelog/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of `rows` by writing them to the shared folder and reading them back.

    The written table survives executor loss. Unlike a checkpoint, it also gives the optimizer
    accurate size statistics; estimates would compound with every iteration of an iterative job.
    """
    path = new_work_folder(rows.sparkSession, "step")
    with session_settings(rows.sparkSession, _RELEASE_SHUFFLES):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute aggregates over them in the same pass."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` until the context exits; lost partitions are recomputed."""
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently; wait for all before raising the first failure."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
