"""Size tasks by data volume instead of by the number of cores.

By default, Spark gives each core up to 128 MB of compressed files or 64 MB of shuffle data. That
is over ten million narrow rows, which take gigabytes of memory when sorted or grouped by a
high-cardinality key.
"""

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession

from starforge.session import scoped_settings

TASK_BYTES = 8 * 1024**2

_SHUFFLE_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def scanned_bytes(df: DataFrame) -> int | None:
    """Return the total stored size of the inputs to ``df``, or None if any size is unknown."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    ]
    return None if df.sparkSession._jconf.defaultSizeInBytes() in sizes else sum(sizes)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    return int(
        spark.conf.get(
            _SHUFFLE_PARTITIONS, spark.conf.get("spark.sql.shuffle.partitions")
        )
    )


def limit_task_size(*tables: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that caps task size, so larger ``tables`` get more tasks.

    Scan, shuffle and skewed join partitions are limited to about ``TASK_BYTES``, unless the
    session's limits are already lower. Scans cannot be split below the row group level. Spark
    reads these settings when an action runs, so results must be written inside the block.
    """
    if not tables:
        return nullcontext()
    spark = tables[0].sparkSession
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    limits = {
        "spark.sql.files.maxPartitionBytes": TASK_BYTES,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 2 * TASK_BYTES,
    }
    settings = {
        key: min(limit, parse_bytes(spark.conf.get(key)))
        for key, limit in limits.items()
    }

    # Shuffle data is about twice the stored size. AQE coalesces partitions that turn out small.
    required_partitions = (
        2 * sum(scanned_bytes(table) or 0 for table in tables) // TASK_BYTES
    )
    settings[_SHUFFLE_PARTITIONS] = max(required_partitions, shuffle_partitions(spark))
    return scoped_settings(spark, {key: str(value) for key, value in settings.items()})


def fits_single_task(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is known and at most ``TASK_BYTES``."""
    size = scanned_bytes(df)
    return size is not None and size <= TASK_BYTES
