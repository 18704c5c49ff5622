"""Test the command-line entry point for the corpus jobs."""

import pytest

from starforge.llm import __main__ as command_line
from starforge.llm import sql
from tests.llm.corpus import documents
from tests.support import assert_rows


def test_cli_writes_job_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    output_path = str(tmp_path / "spans")
    # Dummy password, not a real credential.
    documents(spark, [(1, "passwd=hunter2")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    command_line.main(["secret_spans", "--data", str(tmp_path), "--out", output_path])
    assert_rows(
        spark.read.parquet(output_path).select("doc_id", "spans"), [(1, "assign:0:14")]
    )
