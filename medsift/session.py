"""SparkSession setup, configuration overrides and concurrent execution of Spark actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ROWS_PER_TASK = 1_000_000


def build_session(
    app_name: str = "medsift", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are set at submit time."""
    defaults = {"spark.ui.enabled": "false", "spark.sql.session.timeZone": "UTC"}
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return True if the session runs in local mode, with no separate executor processes."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def task_slots(spark: SparkSession) -> int:
    """Return the parallelism to use where adaptive query execution cannot choose it.

    On a cluster, executors may not have started yet, so the shuffle partition count is the minimum.
    """
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def partitions_sized_for(
    spark: SparkSession, num_rows: int
) -> AbstractContextManager[None]:
    """Temporarily use enough scan and shuffle partitions to fit ``num_rows`` rows in memory."""
    num_tasks = num_rows // ROWS_PER_TASK + 1
    minimums = {
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism,
        "spark.sql.shuffle.partitions": int(
            spark.conf.get("spark.sql.shuffle.partitions")
        ),
    }
    return overridden(
        spark, {key: str(max(num_tasks, value)) for key, value in minimums.items()}
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
