"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All stages
except the last preserve their input columns, regardless of column names. Stages accept null ids,
null and empty text, duplicate rows and empty tables; see each stage for how they are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from starforge.llm.decontamination import drop_contaminated
from starforge.llm.jobs import END_OF_DOCUMENT, TOKENIZER
from starforge.llm.line_dedup import drop_repeated_lines
from starforge.llm.near_duplicates import drop_near_duplicates
from starforge.llm.packing import pack_documents
from starforge.llm.quality_rules import drop_low_quality
from starforge.llm.tokenizing import get_tokenizer_path
from starforge.sources.tables import read_table
from starforge.storage.scratch import Workspace, materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty documents."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left empty."""
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents without text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return its chunks with their ids and sequence positions."""
    return pack_documents(docs, get_tokenizer_path(TOKENIZER), END_OF_DOCUMENT)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, last_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in filter_stages:
            previous_docs, docs = docs, workspace.hold(stage(spark, docs, sf_dir))
            workspace.release(previous_docs)
        return materialize(last_stage(spark, docs, sf_dir))
