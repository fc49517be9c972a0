"""Spark session setup for the CLI and a helper for running actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

# None of these settings affect results, so the library also works with an externally created session.
DEFAULT_SETTINGS = {
    "spark.app.name": "titlemill",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The jobs reuse generated code across many stages; a larger cache avoids recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; master, memory and partition counts are left to ``spark-submit`` or ``settings``."""
    conf = SparkConf().setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently and return their results; errors are raised only after all have finished.

    This lets one action use executors that another leaves idle. Job groups and tags are inherited.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
