"""SparkSession factory with the configuration the jobs are tuned for.

The jobs run on any session; these settings only improve performance and resource usage.
"""

import re
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

SETTINGS = {
    # Clean up checkpoints from iterative and streaming jobs once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches and sets per category or day fit in memory; the default sort fallback is 128 keys.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Streaming and iterative jobs repeat the same query plans, so reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Streaming jobs keep a little state per user session; RocksDB holds it on disk, off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# Uses the configured Hive metastore, falling back to a local one in the working directory.
PERSISTENT_CATALOG = {"spark.sql.catalogImplementation": "hive"}


def read_settings(path: str) -> dict[str, str]:
    """Parse a ``spark-submit`` properties file with one key-value pair per line."""
    pattern = r"^[ \t]*([^\s#=]+)[ \t]*[ \t=][ \t]*(.*?)[ \t]*$"
    return dict(
        re.findall(pattern, Path(path).read_text(encoding="utf-8"), re.MULTILINE)
    )


def build_session(
    app_name: str = "shoptrail",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
