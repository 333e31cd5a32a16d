"""Submit independent Spark jobs concurrently, so small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Takes a function and its arguments, and runs it in a background thread.
Starter = Callable[..., Future]

_MAX_STEPS = 32


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Starter]:
    """Yield a function that submits steps to a thread pool, and wait for all of them on exit.

    A step may submit more steps. If one fails, in-flight steps finish before the error is raised.
    """
    futures: list[Future] = []

    def run_with_active_session(step: Callable[[], Any]) -> Any:
        # A new thread has no active session, which Spark needs to look up some settings.
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return step()

    def submit(step: Callable[..., Any], /, *args: Any, **kwargs: Any) -> Future:
        target = inheritable_thread_target(spark)(run_with_active_session)
        future = thread_pool.submit(target, partial(step, *args, **kwargs))
        futures.append(future)
        return future

    with ThreadPoolExecutor(_MAX_STEPS) as thread_pool:
        yield submit
        while futures:
            futures.pop(0).result()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order."""
    with side_by_side(spark) as submit:
        futures = [submit(step) for step in steps]
    return [future.result() for future in futures]
