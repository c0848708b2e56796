"""Create a Spark session and run independent steps concurrently within it."""

import threading
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Name = TypeVar("Name")
Result = TypeVar("Result")

# A load runs hundreds of short Spark jobs, so per-job planning and compilation overhead matters.
_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Recording the call site of every column expression takes several calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With a per-session class loader, generated code resolves its classes over the network.
    "spark.sql.artifact.isolation.enabled": "false",
    # A load generates more classes than the default cache size of 100, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def start_session(
    app_name: str,
    master: str | None = None,
    extra_conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for the jobs. They produce the same results in any session."""
    builder = SparkSession.builder.appName(app_name).config(map=_DEFAULT_SPARK_CONF)
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(extra_conf or {})).getOrCreate()


def run_concurrently(
    spark: SparkSession,
    names: Iterable[Name],
    step: Callable[[Name], Result],
    at_once: int = 4,
) -> dict[Name, Result]:
    """Run `step` for each name in a thread pool, so small tables do not leave the cluster idle.

    After a failure, pending steps are skipped. Running steps finish before the error is raised.
    """
    failure_event = threading.Event()

    def run_step(name: Name) -> Result | None:
        if failure_event.is_set():
            return None
        try:
            return step(name)
        except BaseException:
            failure_event.set()
            raise

    with ThreadPoolExecutor(at_once) as pool:
        # Wrap each step separately: each thread needs its own copy of the job properties.
        futures = {
            n: pool.submit(inheritable_thread_target(spark)(run_step), n) for n in names
        }
    return {name: future.result() for name, future in futures.items()}
