"""Test record extraction from logged API responses. All bodies, valid or not, are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from starforge.endpoint import jobs, sql
from starforge.endpoint.extract import ResumableExtract
from starforge.endpoint.listings import ResponseLog, audit_listings
from starforge.endpoint.records import detect_field_drift, land_records
from tests.support import (
    assert_matches_sql,
    assert_rows,
    frame,
    page,
    build_response_log,
    write_tables,
)

INT64_RANGE = range(-(2**63), 2**63)

LISTING_RESPONSES = [
    (1, "a", 429, None),
    (1, "a", 200, page("f1", "f2", next="b", count=4)),
    (1, "a", 200, page("refetched")),
    (1, "b", 200, '{"next": "c"}'),
    (1, "c", 200, page("f2", next="")),
    (2, "a", 200, page("g1", next="b", count="many")),
    (2, "b", 503, page("error page")),
    (2, "b", 200, '{"results": [{"set_num": "cut'),
    (2, "b", 200, page("g2", next="a")),
    (2, "a", 200, page("g1 again", next="b")),
    (3, "a", 200, page("h1", next="lost", count=2)),
    (4, "a", 200, page("i1", next="a")),
    (5, "a", 200, "<html>"),
    (6, "a", 429, None),
    *[(7, "a", 500, None)] * 4,
    (7, "a", 200, page("too late")),
]


@pytest.fixture
def log(spark):
    return lambda *responses: frame(
        spark, "api_responses", build_response_log(*responses)
    )


def test_only_well_formed_json_objects_are_parsed(spark, log, tmp_path, caplog):
    valid = page("f1")
    bodies = [
        None,
        "",
        "null",
        "[]",
        f"[{valid}]",
        valid[:-1],
        valid + "x",
        valid + valid,
    ]
    bodies += [
        f"{valid},{valid}",
        f"{valid},{valid}]}}",
        valid.replace('"', "'"),
        '{"a": NaN}',
    ]
    bodies += [
        '{"a": 1,}',
        '{"results": [{"a": 1},]}',
        '{"a": "\\x"}',
        valid + ', "a": 1',
    ]
    responses = [(1, "a", 200, body) for body in bodies]
    responses += [
        (1, "a", 200, f" {valid}\n"),
        (1, "a", 200, '{"results": 3}'),
        (1, "a", 500, valid),
    ]

    records = land_records(log(*responses), str(tmp_path))
    assert_rows(records.select("response_id", "set_num"), [(len(bodies) + 1, "f1")])
    report = spark.read.parquet(str(tmp_path / "kind=unreadable")).select("response_id")
    assert_rows(report, zip(range(1, len(bodies) + 1)))
    assert f"{len(bodies)} pages could not be read" in caplog.text


def test_field_type_mismatch_does_not_drop_record(log, tmp_path):
    results = [
        {"set_num": "é\n🧱", "num_parts": 2**63 - 1, "Name": "other case", "new": 1},
        None,
        "{}",
        {"set_num": 12, "name": {"a": [1, True]}, "num_parts": "4"},
        {"name": False, "num_parts": 4.5},
        {},
    ]
    records = land_records(
        log((1, "a", 200, json.dumps({"results": results}))), str(tmp_path)
    )
    expected = [
        (1, "é\n🧱", None, 2**63 - 1),
        (4, "12", '{"a":[1,true]}', None),
        (5, None, "false", None),
        (6, None, None, None),
    ]
    assert_rows(records.select("position", "set_num", "name", "num_parts"), expected)


def test_parsing_matches_strict_json_parser_on_fuzzed_pages(log, tmp_path):
    rng = random.Random(5)
    values = [None, 7, -(2**63), 2**63, 1.5, "7", "", True, [], {}, [{"num_parts": 1}]]

    def generate_fuzzed_body() -> str:
        items = [{"num_parts": rng.choice([3, rng.choice(values)]), "x": values}] * 2
        results = rng.choice([items, [*items, rng.choice(values)], rng.choice(values)])
        body = json.dumps({"count": rng.choice([2, *values]), "results": results})
        offset = rng.randrange(len(body) + 1)
        extra_char = rng.choice('{}[],:" 1')
        head, tail = body[:offset], body[offset:]
        return rng.choice([body, head, tail, head + tail[1:], head + extra_char + tail])

    def parse_strict(body: str) -> list[tuple]:
        try:
            results = json.loads(body)["results"]
        except (ValueError, KeyError, TypeError):
            return []
        items = enumerate(results if isinstance(results, list) else [], start=1)
        counts = [
            (pos, item.get("num_parts"))
            for pos, item in items
            if isinstance(item, dict)
        ]
        return [
            (pos, n if type(n) is int and n in INT64_RANGE else None)
            for pos, n in counts
        ]

    bodies = [generate_fuzzed_body() for _ in range(4000)]
    records = land_records(
        log(*[(1, "a", 200, body) for body in bodies]), str(tmp_path)
    )
    expected = [
        (n, *record)
        for n, body in enumerate(bodies, start=1)
        for record in parse_strict(body)
    ]
    assert_rows(records.select("response_id", "position", "num_parts"), expected)


def test_duplicate_json_key_keeps_last_value(log, tmp_path):
    body = '{"results": [{"name": "first", "name": "last"}]}'
    assert_rows(
        land_records(log((1, "a", 200, body)), str(tmp_path)).select("name"), [["last"]]
    )


@pytest.mark.parametrize("neighbor", ['{"num_parts": null}', '{"num_parts": "7"}'])
def test_records_on_same_page_are_parsed_independently(log, tmp_path, neighbor):
    record = (
        '{"set_num": 10.0, "name": "x", "name": {"z": 1, "a": "\\""}, "num_parts": 7}'
    )
    responses = log(
        (1, "a", 200, f'{{"count": 1, "count": 2, "results": [{record}, {neighbor}]}}')
    )
    records = land_records(responses, str(tmp_path)).select(
        "set_num", "name", "num_parts"
    )
    assert_rows(records, [("10.0", '{"z":1,"a":"\\""}', 7), (None, None, None)])
    assert_rows(audit_listings(responses), [(1, "complete", "a", 1, 2, 2, 1)])
    name_drift = detect_field_drift(responses).filter("field = 'name'")
    assert_rows(name_drift.select("json_type", "records"), [("object", 1)])


def test_json_encoded_strings_are_not_parsed_as_records(log, tmp_path):
    responses = log(
        *[(1, "a", 200, json.dumps({"results": text})) for text in ("[{}]", ["{}"])]
    )
    assert land_records(responses, str(tmp_path)).isEmpty()
    assert detect_field_drift(responses).isEmpty()


def test_drift_counts_empty_records_and_distinguishes_null_from_missing(log):
    results = [
        {"name": None, "Name": 1.5},
        {"name": "x", "a.b": [], "Name": 2},
        {},
        {"": {}},
        7,
    ]
    drift = detect_field_drift(log((1, "a", 200, json.dumps({"results": results}))))
    expected = [
        ("name", "null", 0.25, True),
        ("name", "string", 0.25, True),
        ("Name", "number", 0.5, False),
        ("a.b", "array", 0.25, False),
        ("", "object", 0.25, False),
    ]
    assert_rows(drift.select("field", "json_type", "share", "known"), expected)


def test_audit_reports_termination_reason_per_listing(log):
    expected = [
        (1, "complete", "c", 3, 3, 4, 2),
        (2, "http_error", "b", 1, 1, None, None),
        (3, "no_response", "lost", 1, 1, 2, 1),
        (4, "loop", "a", 1, 1, None, None),
        (5, "bad_body", "a", 0, 0, None, None),
        (6, "no_response", "a", 0, 0, None, None),
        (7, "http_error", "a", 0, 0, None, None),
    ]
    assert_rows(audit_listings(log(*LISTING_RESPONSES)), expected)


def test_extract_resumes_from_checkpoint(spark, log, tmp_path):
    ResumableExtract(spark, str(tmp_path)).run_with_retries(
        log(*LISTING_RESPONSES), max_runs=2
    )
    restarted = ResumableExtract(spark, str(tmp_path))
    records = restarted.run_with_retries(log(*LISTING_RESPONSES))

    retried_records = records.filter("listing_id IN (2, 7)").select(
        "set_num", "page", "run"
    )
    assert_rows(retried_records, [("g1", 1, 1), ("g2", 2, 3)])
    assert records.count() == 7
    expected = [(3, 2, "lost"), (5, 1, "a"), (6, 1, "a"), (7, 1, "a")]
    assert_rows(restarted.unfinished().select("listing_id", "page", "url"), expected)


def test_extract_resumes_with_new_response_log(spark, log, tmp_path):
    extract = ResumableExtract(spark, str(tmp_path))
    extract.run(
        ResponseLog(log((1, "a", 200, page("f1", next="b")), (1, "b", 500, None)))
    )
    retry_log = log((1, "b", 200, page("f2")), (2, "a", 200, page("g1")))
    retry_log = ResponseLog(retry_log.withColumn("fetched_at", F.current_timestamp()))

    assert extract.run(retry_log)
    assert not extract.run(retry_log)
    expected = [("f1", 1, 1), ("f2", 2, 2), ("g1", 1, 2)]
    assert_rows(extract.records().select("set_num", "page", "run"), expected)


def test_extract_paginates_through_hundreds_of_pages(spark, tmp_path):
    pages = [
        (9, str(n), 200, page(f"f{n}", next=str((n + 1) % 300))) for n in range(300)
    ]
    responses = build_response_log(
        *LISTING_RESPONSES, pages[0], (9, "290", 502, None), *reversed(pages[1:])
    )
    data_dir = write_tables(tmp_path, api_responses=responses)
    records = jobs.resume_api_extract(spark, data_dir)
    assert records.filter("listing_id = 9").count() == 300
    assert_matches_sql(records, sql.RESUME_API_EXTRACT_SQL, data_dir)
