"""Reference SQL and validation for jobs that produce exact results."""

from importlib import import_module

from starforge.jobs import PACKAGES, get_package_jobs, run_job
from tests.support import assert_matches_sql, physical_plan

APPROXIMATE_PACKAGES = ("sketches", "learning")
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

SQL_BY_JOB = {
    name: getattr(import_module(f"starforge.{package}.sql"), f"{name.upper()}_SQL")
    for package in PACKAGES
    if package not in APPROXIMATE_PACKAGES
    for name in get_package_jobs(package)
}


def compare_with_sql(spark, job: str, data_dir: str) -> None:
    result = run_job(spark, job, data_dir)
    assert_matches_sql(result, SQL_BY_JOB[job], data_dir)
    assert not [name for name in UNSCALABLE_OPERATORS if name in physical_plan(result)]
