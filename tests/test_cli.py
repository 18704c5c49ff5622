"""Test the command-line interface."""

import pytest

from starforge import cli
from starforge.jobs import get_all_jobs
from tests.support import assert_rows, write_table, write_tables


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args, status=0, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        assert cli.main([*args, *flags]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def test_list_describes_every_job(run):
    job_names = [
        line.split()[0] for line in run("list").splitlines() if line.startswith(" ")
    ]
    assert job_names == list(get_all_jobs())


def test_run_writes_result_and_job_state_tables(spark, run, tmp_path):
    data_dir = write_tables(tmp_path / "data", inventory_parts=[(1, "a", 2, 3)])
    run("run", "surrogate_key_facts", data=data_dir, out=tmp_path)
    result = spark.read.parquet(str(tmp_path / "surrogate_key_facts.parquet"))
    assert_rows(result, [(1, 1, 2, 3, True)])
    assert (tmp_path / "part_keys").is_dir()


def test_jdbc_options_are_passed_to_source(spark):
    argv = (
        "stage --source jdbc:x --raw r --connections 5 --range-column sets year".split()
    )
    source = cli._open_source(spark, cli._build_parser().parse_args(argv))
    assert (source.connections, source.range_columns) == (5, {"sets": "year"})


def test_stream_processes_pending_inbox_files(run, tmp_path):
    write_table(
        tmp_path / "inbox" / "a.parquet", "inventory_parts", [(4711, "a", 2, 3)]
    )
    folders = {name: tmp_path / name for name in ("inbox", "data", "out")}
    assert "4711" in run("stream", "inventory_totals", **folders)


def test_missing_dataset_fails_without_traceback(run, tmp_path):
    message = run(
        "transform", raw=tmp_path / "raw", transformed=tmp_path / "out", status=1
    )
    assert (
        "lacks inventory_tbl/inventories.csv" in message and "Traceback" not in message
    )


def test_stage_fails_when_source_has_no_tables(run, tmp_path):
    assert "none of" in run(
        "stage", source=tmp_path / "nowhere", raw=tmp_path, status=1
    )


def test_connection_error_does_not_leak_password(run, tmp_path, monkeypatch):
    # Fake password, used only in this test.
    monkeypatch.setenv("STARFORGE_SOURCE_PASSWORD", "hunter2")
    message = run("stage", source="jdbc:derby:memory:hunter2", raw=tmp_path, status=1)
    assert "not found" in message and "hunter2" not in message
