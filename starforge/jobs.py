"""Discover batch jobs and run them by name.

A job is a public function ``job(spark, data_dir)`` in a package's ``jobs`` module. Jobs that
write their own tables also accept ``out_dir``.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Job = Callable[..., DataFrame]

PACKAGES = (
    "plans",
    "endpoint",
    "quality",
    "incremental",
    "reports",
    "hierarchy",
    "mining",
    "sketches",
    "learning",
)


def get_package_jobs(package: str) -> dict[str, Job]:
    """Return a package's jobs, keyed by name, in definition order."""
    module = import_module(f"starforge.{package}.jobs")
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs from all packages, keyed by name."""
    return {
        name: job
        for package in PACKAGES
        for name, job in get_package_jobs(package).items()
    }


def run_job(
    spark: SparkSession, name: str, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the named job, passing ``out_dir`` if the job accepts it."""
    job = get_all_jobs()[name]
    if "out_dir" in inspect.signature(job).parameters:
        return job(spark, data_dir, out_dir)
    return job(spark, data_dir)
