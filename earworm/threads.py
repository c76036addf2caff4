"""Run independent Spark jobs concurrently to reduce executor idle time between short stages."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


class SparkThreadPool(ThreadPoolExecutor):
    """A thread pool whose Spark jobs inherit the caller's job group, tags and scheduler pool."""

    def __init__(self, spark: SparkSession, size: int):
        super().__init__(size)
        self.spark, self.size = spark, size

    def submit(self, fn: Callable, /, *args, **kwargs) -> Future:
        return super().submit(
            inheritable_thread_target(self.spark)(fn), *args, **kwargs
        )
