"""SparkSession builders and the recommended configuration for the jobs."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods over 8,000 bytes, and whole-stage codegen for a hundred columns
# exceeds that. With this limit Spark falls back to smaller methods, which run three times as fast.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

DEFAULT_SETTINGS = {
    **WIDE_ROW_SETTINGS,
    "spark.app.name": "riskframe",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle before the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Delete checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Cross-validation folds and micro-batches repeat their query plans, so cache the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every Column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def apply_unless_set(spark: SparkSession, settings: dict[str, str]) -> None:
    """Apply settings to a session without overriding any that are already set."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session; the master and resources are left to ``spark-submit``."""
    conf = SparkConf().setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()


def create_local_session(
    cores: int | str = "*", settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a local-mode session for tests and experiments."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "12g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g",
        "spark.sql.shuffle.partitions": "8",
        # Let small inputs use every core, and avoid zeroing a 64 MB memory page for each sort.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        "spark.buffer.pageSize": "2m",
    }
    return build_session({**local_settings, **(settings or {})})
