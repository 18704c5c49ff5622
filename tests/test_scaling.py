"""Tests that task size stays bounded as tables grow and that shuffle data stays compact."""

import gzip
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from starforge.jobs import run_job
from starforge.operators import cooccurrence, gaps, parcels
from starforge.plans import warehouse
from starforge.session import scoped_settings
from starforge.storage import tasks
from tests.exact_jobs import compare_with_sql
from tests.support import assert_rows, frame, physical_plan, write_tables

# Make Spark default to one task for a small table, simulating an oversized partition on a cluster.
SINGLE_CORE_SETTINGS = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}


@pytest.fixture
def catalog(spark, tmp_path, monkeypatch):
    """Yield a directory of 400 sets with 20 lines each, exceeding a lowered task size limit."""
    rng, set_ids = random.Random(1), range(400)
    data_dir = write_tables(
        tmp_path / "catalog",
        brick_sets=[(f"s{n}", "", 1990 + n % 30, n % 40) for n in set_ids],
        brick_parts=[(f"p{part}",) for part in range(90)],
        inventories=[(n, 1, f"s{n}") for n in set_ids],
        inventory_parts=[
            (n, f"p{part}", part % 3, 1)
            for n in set_ids
            for part in rng.sample(range(100), 20)
        ],
    )
    monkeypatch.setattr(tasks, "TASK_BYTES", 4_000)
    with scoped_settings(spark, SINGLE_CORE_SETTINGS):
        yield data_dir


def assert_distributed_across_tasks(df) -> None:
    rows_per_file = [
        row["count"] for row in df.groupBy(F.input_file_name()).count().collect()
    ]
    assert max(rows_per_file) < 0.8 * sum(rows_per_file)


def test_top_parts_per_theme_limits_task_size(spark, catalog):
    assert_distributed_across_tasks(run_job(spark, "top_parts_per_theme", catalog))
    compare_with_sql(spark, "top_parts_per_theme", catalog)


def test_overlapping_task_size_contexts_restore_settings(spark):
    original_settings = spark.conf.getAll
    first, second = (tasks.limit_task_size(spark.range(9)) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(
            tasks.TASK_BYTES
        )
    assert spark.conf.getAll == original_settings


@pytest.mark.parametrize(
    "lists",
    [[[]], [[0, 127, 255, 256, 2**14 + 256, 2**40], [], [5], [2**63 - 1], [1, 2**62]]],
)
def test_pack_unpack_round_trip(lists):
    packed, _ = gaps.pack(pa.array([[1], [2, 300], *lists], pa.list_(pa.int64()))[1:])
    values, sizes = gaps.unpack(packed[1:])
    assert values.tolist() == sum(lists, [])
    assert sizes.tolist() == [len(values) for values in lists]


def test_stripes_use_one_byte_per_pair_for_small_deltas(spark):
    encoded_items = spark.range(1, 201).select(
        F.lit(1).alias("basket"), F.col("id").alias("anchor")
    )
    total_bytes = F.sum(F.octet_length("partners"))
    assert_rows(
        cooccurrence._build_stripes(encoded_items).agg(total_bytes), [(200 * 199 // 2,)]
    )


def test_repartition_compressed_colocates_rows_by_key(spark):
    rows = [(n % 7 or None, f"row {n % 50}" if n % 9 else None) for n in range(500)]
    repartitioned = parcels.repartition_compressed(
        frame(spark, "key long, text string", rows), "key"
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows(repartitioned, rows)
        assert (
            repartitioned.select("key", F.spark_partition_id()).distinct().count() == 7
        )


def test_serialization_compresses_small_deltas_and_flushes_full_buffers(monkeypatch):
    rng = random.Random(3)
    packed = [bytes(rng.choices(range(32), k=100)) for _ in range(1_000)]
    batch = pa.record_batch({"partners": packed, parcels._ADDRESS: [0, 1] * 500})
    monkeypatch.setattr(parcels, "GATHERED_BYTES", 50_000)
    serialized = list(
        parcels._serialize_batches([batch[:300], batch[300:600], batch[600:]])
    )
    assert [chunk["address"].to_pylist() for chunk in serialized] == [[0, 1], [0, 1]]
    assert sum(chunk.nbytes for chunk in serialized) < 0.75 * sum(map(len, packed))
    deserialized = pa.Table.from_batches(parcels._deserialize_batches(serialized))
    assert sorted(deserialized["partners"].to_pylist()) == sorted(packed)


def test_predict_set_theme_limits_task_size(spark, catalog):
    assert_distributed_across_tasks(run_job(spark, "predict_set_theme", catalog))


def test_explode_set_parts_limits_task_size(spark, catalog):
    assert_distributed_across_tasks(run_job(spark, "explode_set_parts", catalog))
    compare_with_sql(spark, "explode_set_parts", catalog)


def test_suggest_missing_parts_limits_task_size(spark, catalog):
    assert_distributed_across_tasks(run_job(spark, "suggest_missing_parts", catalog))


def test_quarantine_partitioned_write_avoids_sort(
    spark, catalog, tmp_path, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        if "verdict" in writer._df.columns:
            explain_sql = (
                "EXPLAIN INSERT INTO verdicts SELECT quantity, verdict FROM {rows}"
            )
            plans.append(spark.sql(explain_sql, rows=writer._df).first()[0])
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    spark.sql(
        "CREATE TABLE verdicts (quantity long) USING parquet PARTITIONED BY (verdict string)"
        f" LOCATION '{tmp_path / 'verdicts'}'"
    )
    try:
        compare_with_sql(spark, "quarantine_part_lines", catalog)
    finally:
        spark.sql("DROP TABLE verdicts")
    (plan,) = plans
    assert "WriteFiles" in plan and "Sort [verdict" not in plan


def test_estimate_set_year_limits_task_size(spark, catalog):
    assert_distributed_across_tasks(run_job(spark, "estimate_set_year", catalog))


def assert_lines_join_avoids_sort(spark, job: str, data_dir: str) -> None:
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(run_job(spark, job, data_dir))
        assert "ShuffledHashJoin [coalesce(part_num" in plan
        assert "Sort [coalesce(part_num" not in plan
        compare_with_sql(spark, job, data_dir)


def test_parts_master_falls_back_to_shuffled_hash_join(spark, catalog):
    assert_lines_join_avoids_sort(spark, "parts_master", catalog)


def test_distinct_part_lines_limits_task_size(spark, catalog):
    assert_distributed_across_tasks(run_job(spark, "distinct_part_lines", catalog))
    compare_with_sql(spark, "distinct_part_lines", catalog)


def test_surrogate_key_facts_falls_back_to_shuffled_hash_join(spark, catalog):
    assert_lines_join_avoids_sort(spark, "surrogate_key_facts", catalog)


@pytest.mark.parametrize(
    ("job", "text", "shuffles"),
    [("ft_inv_minifigs", "set_url", 1), ("dimension_parts", "part_?[mM]aterial", 3)],
)
def test_catalog_text_columns_have_expected_shuffle_count(
    spark, tmp_path, capsys, job, text, shuffles
):
    keys = ["a", "a", "b", None]
    data_dir = write_tables(
        tmp_path,
        inventories=[(1, 1, "s"), (1, 2, "s"), (None, 1, None)],
        inventory_minifigs=[
            (n, key, 2) for n in (1, 2, None) for key in (*keys, "unknown")
        ],
        minifigs=[
            (key, "name", 3, None, f"/{key}", "2020-01-02T03:04:05Z") for key in keys
        ],
        inventory_parts=[(1, key) for key in (*keys, "unknown")],
        brick_parts=[(key, "name", 1, "Plastic") for key in (*keys, "unused")],
        part_relationships=[
            ("P", "b", key) for key in ("a", "unknown", "unused", None)
        ],
    )
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        run_job(spark, job, data_dir).explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput (.*)", capsys.readouterr().out
        )
        compare_with_sql(spark, job, data_dir)
    assert (
        sum(bool(re.search(text, columns)) for columns in exchange_inputs) == shuffles
    )
