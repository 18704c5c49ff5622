"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame, sample_data_dir

_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)

PYTHON_OPERATORS = ("EvalPython", "InArrow", "InPandas", "ExistingRDD")

# The operators' internal and output column names, plus names that need quoting.
CLASHING_NAMES = (
    *"row text_hash count kept n_words line rank node bucket size start end ids tier".split(),
    *"host token address verdict secrets role data n_bytes is_first removed shape".split(),
    "a.b",
    "c`d",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return null/empty/blank texts, null/duplicate ids, a duplicate row and unusual characters."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c\n"),
        (None, generate_text(903, 70)),
        (None, None),
        (904, generate_text(904, 70)),
        (904, generate_text(904, 70)),
        (905, generate_text(905, 70)),
        (905, generate_text(906, 70)),
        (-(2**63), "Ünï😀code İß 漢字 a\u00a0b \x00 x\u2028y  \u2003 z's"),
        (2**63 - 1, "w" * 3000),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows."""
    return frame(spark, "doc_id long, text string", rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's own columns."""
    return df.select("*", *[F.lit("theirs").alias(name) for name in CLASHING_NAMES])


def read_supplied_rows(table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    table = pq.read_table(
        f"{sample_data_dir('sf0.01')}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return split_words((text or "").translate(_LOWER_CASE))
