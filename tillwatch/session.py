"""Spark session setup for the CLI. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static configuration that can't be changed once the session has started.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A warehouse build generates more classes than the default codegen cache of 100 entries holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site per column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Writes sort each task's rows, which take ten times their on-disk size. Spark's default 128 MB splits would spill.
_SMALL_SPLITS_CONFIG = {"spark.sql.files.maxPartitionBytes": "32m"}

# Defaults that apply unless overridden by spark-submit or the caller.
_DEFAULT_CONFIG = {
    **_SMALL_SPLITS_CONFIG,
    "spark.sql.session.timeZone": "UTC",
    # Streaming state has a row per user, so keep it on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Listing a few months of date partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the one passed to spark-submit applies."""
    builder = SparkSession.builder.appName("tillwatch").config(
        map=_STARTUP_CONFIG | dict(overrides or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    defaults = dict(_DEFAULT_CONFIG)
    spark_conf = spark.sparkContext.getConf()
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone a session with config overrides. Jobs on the original session are unaffected."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    # A builder can set core configs such as spark.checkpoint.dir on a running session, which ``conf.set`` would reject.
    new_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    for key, value in (spark.conf.getAll | dict(overrides)).items():
        if inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


def with_small_splits(spark: SparkSession) -> SparkSession:
    """Return a session with input splits small enough to sort in memory, unless a split size is already set."""
    missing_conf = {
        key: value
        for key, value in _SMALL_SPLITS_CONFIG.items()
        if spark.conf.get(key, None) is None
    }
    return clone_session(spark, missing_conf) if missing_conf else spark
