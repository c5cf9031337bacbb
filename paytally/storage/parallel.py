"""Run independent writes concurrently so that small ones do not leave the cluster idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Action = Callable[[], object]


@contextmanager
def meanwhile(spark: SparkSession, *actions: Action) -> Iterator[Action]:
    """Run actions in background threads during a ``with`` block, in the caller's job group.

    Yields a function that waits for them and raises the first failure. It also runs on normal exit.
    """
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(wrap_target(action)) for action in actions]

        def wait() -> None:
            for future in futures:
                future.result()

        yield wait
        wait()


def run_in_parallel(spark: SparkSession, *actions: Action) -> None:
    """Run the actions in the caller's job group, wait for all, and raise the first failure."""
    with meanwhile(spark, *actions) as wait:
        wait()
