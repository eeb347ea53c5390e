"""Configure Spark sessions and run independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from operator import call
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning only. Results never depend on the session configuration.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # SIM IDs share a common prefix, which makes them slow to sort. This lets AQE use a shuffled
    # hash join when every partition on one side is small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. Omit ``master`` when using spark-submit."""
    builder = SparkSession.builder.appName("simtally")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONF, **(conf or {})}).getOrCreate()


def copy_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Copy the settings to a new session with ``conf`` overrides. The original is unchanged."""
    new_session = spark.newSession()
    for key, value in {**spark.conf.getAll, **conf}.items():
        if new_session.conf.get(key, None) != value:
            new_session.conf.set(key, value)
    return new_session


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def parallel_map(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small jobs do not queue behind large ones.

    The threads inherit the caller's job group, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in input order."""
    return parallel_map(spark, call, actions)
