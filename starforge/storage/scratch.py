"""Materialize intermediate tables on shared cluster storage.

Results that are read more than once, or that feed the next iteration of a loop, are written
as Parquet under ``spark.checkpoint.dir``. Unlike cached data, they survive executor loss and give
Spark accurate size statistics for join planning.
"""

import tempfile
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starforge.session import scoped_settings
from starforge.storage.files import Storage, join_path

# Upstream shuffle files are no longer needed once a table is materialized.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, falling back to the temp directory in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    return Storage(spark).make_temporary_folder(get_shared_folder(spark))


def resolve_output_folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return the path for ``name`` under ``out_dir``, or under a new scratch folder if unset."""
    return join_path(out_dir or create_scratch_folder(spark), name)


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_and_reload_with_metric(
    df: DataFrame, path: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Like :func:`write_and_reload`, but also return a metric observed during the write."""
    observation = Observation()
    reloaded_df = write_and_reload(
        df.observe(observation, metric.alias("measure")), path
    )
    return reloaded_df, observation.get["measure"]


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch folder and read it back, truncating its lineage."""
    return write_and_reload(df, resolve_output_folder(df.sparkSession, None, "rows"))


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return an aggregate metric without a second job."""
    return write_and_reload_with_metric(
        df, resolve_output_folder(df.sparkSession, None, "rows"), metric
    )


class Workspace:
    """A context manager that tracks and cleans up one computation's intermediate tables.

    Tables are deleted when they are released or when the ``with`` block exits. Use
    :func:`materialize` for results that must outlive the block. Without a ``with`` block,
    unreleased tables are kept until the application exits.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._storage = Storage(spark)
        self._tables: dict[str, DataFrame | None] = {}
        self._latest_pass: DataFrame | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        for folder in list(self._tables):
            self._remove(folder)

    def hold(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in this workspace, truncating its lineage."""
        folder = self._new_folder()
        with scoped_settings(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            self._tables[folder] = write_and_reload(df, join_path(folder, "rows"))
        return self._tables[folder]

    def hold_measured(self, df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Like :meth:`hold`, but also return an aggregate metric without a second job."""
        observation = Observation()
        table = self.hold(df.observe(observation, metric.alias("measure")))
        return table, observation.get["measure"]

    def hold_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Like :meth:`hold`, but also return the row count."""
        return self.hold_measured(df, F.count("*"))

    def hold_next(self, df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Like :meth:`hold_measured`, but also release the previous iteration's table."""
        previous_df = self._latest_pass
        self._latest_pass, metric_value = self.hold_measured(df, metric)
        self.release(previous_df)
        return self._latest_pass, metric_value

    def release(self, *tables: DataFrame | None) -> None:
        """Delete tables returned by :meth:`hold`. Other arguments are ignored."""
        for folder, tracked_df in list(self._tables.items()):
            if tracked_df is not None and any(tracked_df is table for table in tables):
                self._remove(folder)

    def _new_folder(self) -> str:
        folder = self._storage.make_temporary_folder(get_shared_folder(self._spark))
        self._tables[folder] = None
        return folder

    def _remove(self, folder: str) -> None:
        del self._tables[folder]
        self._storage.remove_temporary_folder(folder)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, which is very large if unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast join threshold."""
    return estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def ensure_size_stats(df: DataFrame) -> DataFrame:
    """Give Spark accurate size statistics for a derived lookup before it shuffles a fact table.

    Spark overestimates filtered and joined tables, and corrects the estimate only after both sides
    are shuffled. The lookup is therefore materialized unless it already qualifies for broadcast.
    """
    return df if fits_broadcast(df) else materialize(df)


def with_hash_join_hint(df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a lookup that is too large to broadcast.

    A sort-merge join would buffer all fact rows of a hot key in one task. A hash join streams them
    and holds only the task's partition of the lookup, which should have few duplicate keys.
    """
    return df if fits_broadcast(df) else df.hint("shuffle_hash")
