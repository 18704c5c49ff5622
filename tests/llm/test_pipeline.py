"""Test the output of each corpus pipeline stage, including edge-case rows and empty input."""

from pyspark.sql import functions as F

import corpus_pipeline
from starforge.storage.scratch import materialize
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, frame

ITEM = generate_text(50, 20)
BOILERPLATE_LINE = "the same notice stands under two of the documents"
ROWS = [
    (1, f"{generate_text(1, 80)}\n{BOILERPLATE_LINE}"),
    (2, f"{generate_text(2, 80)}\n{BOILERPLATE_LINE}"),
    (3, "too short"),
    (4, generate_text(1, 80)),
    (5, generate_text(5, 20_000)),
    (6, generate_text(5, 19_000)),
    (7, f"{generate_text(7, 60)} {ITEM}"),
]


def write_documents(spark, data_dir, docs):
    docs.write.parquet(str(data_dir / "documents.parquet"))
    items = frame(spark, "item_id long, text string", [(1, ITEM)])
    items.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_filters_expected_documents(spark, tmp_path):
    docs = with_clashing_columns(documents(spark, ROWS + edge_case_rows()))
    data_dir = write_documents(spark, tmp_path, docs)
    columns = docs.columns
    expected_ids_by_stage = {
        "quality_rules": [1, 2, 4, 5, 6, 7, 904, 904],
        "line_dedup": [1, 2, 5, 6, 7, 904, 904],
        "near_dedup": [1, 2, 5, 7, 904],
        "decontamination": [1, 2, 5, 904],
    }
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.columns == columns
        assert_rows(
            docs.select("doc_id"), zip([*expected_ids_by_stage[name], None, 905, 905])
        )
    assert_rows(
        docs.filter("doc_id = 2").select("text", "row"),
        [(generate_text(2, 80), "theirs")],
    )
    first_pieces = packing_stage(spark, docs, data_dir).filter(F.col("start") == 0)
    assert_rows(first_pieces.select("doc_id"), zip([1, 2, 5, 904, None, 905, 905]))


def test_empty_input(spark, tmp_path):
    pieces = corpus_pipeline.run(
        spark, write_documents(spark, tmp_path, documents(spark, []))
    )
    assert pieces.isEmpty() and "ids" in pieces.columns
