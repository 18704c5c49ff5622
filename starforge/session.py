"""SparkSession defaults and helpers for sharing a session between concurrent actions."""

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Neither feature is used here, and both slow down planning and code generation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 12

# Per (session, config key): the original value, then each active scope's override in entry order.
_SCOPED_VALUES: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_SCOPED_VALUES_LOCK = Lock()


def build_session(
    app_name: str = "starforge",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit.

    Scopes in different threads may overlap and exit in any order; the most recently entered
    active scope takes precedence.
    """
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(_scoped_setting(spark, key, value))
        yield


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark action per item concurrently, so large tables don't block small ones.

    All actions finish before the first failure is raised, so no write outlives the call.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's code with its tasks, so executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


@contextmanager
def _scoped_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    scope_token = object()
    with _SCOPED_VALUES_LOCK:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, value)
        values_by_scope = _SCOPED_VALUES.setdefault(
            (spark, key), {None: previous_value}
        )
        values_by_scope[scope_token] = value
    try:
        yield
    finally:
        with _SCOPED_VALUES_LOCK:
            del values_by_scope[scope_token]
            if len(values_by_scope) == 1:
                del _SCOPED_VALUES[spark, key]
            *_, effective_value = values_by_scope.values()
            if effective_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, effective_value)
