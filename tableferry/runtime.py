"""Driver-side helpers for collecting metadata, building reports and running concurrent Spark jobs."""

import ctypes
import gc
import sys
import time
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import reduce
from operator import call
from typing import TypeVar

import pyarrow as pa
from py4j.clientserver import DEFAULT_WORKER_SLEEP_TIME
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableferry.errors import PlanError

MAX_METADATA_ROWS = 2_000_000
CONCURRENT_JOBS = 8

T = TypeVar("T")
R = TypeVar("R")


def collect_metadata(
    df: DataFrame, description: str, limit: int = MAX_METADATA_ROWS
) -> list[Row]:
    """Collect query planning metadata to the driver, raising ``PlanError`` above ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise PlanError(
            f"more than {limit} {description}; select fewer schemas or tables per run"
        )
    return rows


def report_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few status rows without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def map_concurrently(
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Map ``func`` over ``items`` in a thread pool so small tables do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        # Wrap per item so each wrapper has its own copy of the job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_steps_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in input order."""
    return map_concurrently(spark, call, steps)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark deletes the shuffle files of unreferenced query plans."""
    gc.collect()
    # Py4J releases JVM references to garbage-collected DataFrames only at this polling interval.
    time.sleep(1.2 * DEFAULT_WORKER_SLEEP_TIME)
    spark._jvm.System.gc()


def release_memory(spark: SparkSession) -> None:
    """Return memory freed by the driver process and its JVM to the operating system.

    glibc retains freed blocks for reuse, and they count against the container's memory limit. In a
    long-running application, Python's earlier peak therefore adds to the JVM's later usage. This is
    a no-op with other C libraries and in JVMs without the native heap trim command.
    """
    if sys.platform != "linux":
        return
    if malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        malloc_trim(0)
    jvm = spark._jvm
    arguments = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    # Py4J can only resolve this method through its public interface.
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    with suppress(Py4JJavaError):
        invoke_method.invoke(mbean_server, arguments)
