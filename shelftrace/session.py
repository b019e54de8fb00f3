"""SparkSession setup for the CLI, temporary config overrides, and concurrent execution of independent writes."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Parquet has no usable statistics for Spark's default timestamp encoding.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Multi-step jobs and streaming micro-batches reuse the same generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_conf_override_lock = Lock()
_active_override_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_conf_values: dict[tuple[SparkSession, str], str | None] = {}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The settings affect performance only, not results."""
    builder = SparkSession.builder.appName("shelftrace").config(
        map={**SETTINGS, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def lowered(spark: SparkSession, conf_key: str, limit: int) -> Iterator[None]:
    """Temporarily cap a size or count config at ``limit``. Restore it when the last overlapping context exits."""
    override_key = spark, conf_key
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    with _conf_override_lock:
        _original_conf_values.setdefault(override_key, spark.conf.get(conf_key, None))
        spark.conf.set(conf_key, min(limit, parse_bytes(spark.conf.get(conf_key))))
        _active_override_counts[override_key] += 1
    try:
        yield
    finally:
        with _conf_override_lock:
            _active_override_counts[override_key] -= 1
            if not _active_override_counts[override_key]:
                del _active_override_counts[override_key]
                if (original_value := _original_conf_values.pop(override_key)) is None:
                    spark.conf.unset(conf_key)
                else:
                    spark.conf.set(conf_key, original_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent actions concurrently, wait for all of them, and raise the first failure in argument order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
