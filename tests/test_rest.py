"""Tests for the REST client, using a scripted transport and a virtual clock."""

import time
from collections import Counter
from email.message import Message
from functools import partial
from io import BytesIO
from urllib.error import HTTPError

import pytest
from pyspark.sql import functions as F

from starforge.endpoint.extract import stage_figures
from starforge.session import pickle_module_by_value
from starforge.sources import rest
from starforge.sources.rate_limit import SharedRateLimiter
from starforge.sources.rest import (
    NETWORK_ERROR,
    EndpointConfig,
    HttpResponse,
    fetch_listings,
    retry_delay,
)
from tests.support import assert_rows, frame, page

pickle_module_by_value(__name__)

# The API key and hosts are dummy test values.
FAKE_API_KEY = "made-up-key"
BASE_URL = "https://figures.example/"


class ScriptedTransport:
    """Fake transport that returns each URL's responses in order, then repeats the last one.

    Requests to URLs that are not in the script time out.
    """

    def __init__(self, script):
        self.script = script
        self.asked = Counter()
        self.clock = 0.0

    def get(self, url, headers, timeout):
        if headers != {"Authorization": f"key {FAKE_API_KEY}"}:
            return HttpResponse(401)
        if url not in self.script:
            raise TimeoutError
        self.asked[url] += 1
        return self.script[url][: self.asked[url]][-1]

    def now(self):
        return self.clock

    def sleep(self, seconds):
        self.clock += seconds


class RealTimeTransport(ScriptedTransport):
    """Scripted transport that uses the system clock, which all lanes share."""

    now, sleep = staticmethod(time.time), staticmethod(time.sleep)


def ok(*keys, to=None):
    return HttpResponse(200, body=page(*keys, next=to and BASE_URL + to))


@pytest.fixture
def fetch(spark, tmp_path):
    def run(
        script, seeds=("1",), key=FAKE_API_KEY, transport=ScriptedTransport, **settings
    ):
        script = {BASE_URL + path: responses for path, responses in script.items()}
        endpoint = EndpointConfig(key, transport=partial(transport, script), **settings)
        urls = frame(
            spark, "listing_id long, url string", enumerate(BASE_URL + s for s in seeds)
        )
        return fetch_listings(urls, endpoint, str(tmp_path / "log"))

    return run


def request_timeline(log):
    seconds = F.unix_micros("fetched_at") / 1_000_000
    rows = log.orderBy("fetched_at").select("url", "status", seconds).collect()
    return [(url.removeprefix(BASE_URL), status, ts) for url, status, ts in rows]


def test_pagination_waits_one_second_and_honors_retry_after(fetch, tmp_path):
    log = fetch(
        {
            "1": [ok("a", to="2")],
            "2": [HttpResponse(429, "3"), HttpResponse(429), ok("b")],
        },
        lanes=1,
    )
    urls, statuses, times = zip(*request_timeline(log))
    assert (urls, statuses) == (("1", "2", "2", "2"), (200, 429, 429, 200))
    # Each request is sent in the first rate limit slot after its delay; slots are about 0.1s apart.
    assert all(
        0 <= b - a - delay < 0.11 for a, b, delay in zip(times, times[1:], [1, 3, 1])
    )
    records = stage_figures(log, str(tmp_path / "raw")).records
    assert_rows(
        records.select("page", "set_num", "complete"), [(1, "a", True), (2, "b", True)]
    )


@pytest.mark.parametrize(
    ("script", "statuses"),
    [
        ({"1": [ok(to="2")], "2": [HttpResponse(500), ok()]}, [200, 500]),
        ({"1": [ok(to="unreachable")]}, [200, NETWORK_ERROR]),
        ({"1": [ok(to="2")], "2": [ok(to="1")]}, [200, 200]),
        ({"1": [HttpResponse(200, body="<html>")]}, [200]),
        (
            {"1": [HttpResponse(200, body=page(next="https://elsewhere.example/2"))]},
            [200],
        ),
    ],
    ids=["error", "timeout", "loop", "bad body", "other host"],
)
def test_pagination_stops_on_error_or_invalid_next_link(fetch, script, statuses):
    assert [status for _, status, _ in request_timeline(fetch(script))] == statuses


def test_repeated_throttling_loses_no_pages_across_passes(fetch):
    script = {"1": [ok(to="2")], "2": [*[HttpResponse(429)] * 25, ok(to="3")]}
    script |= {
        str(page_num): [ok(to=str(page_num % 9 + 1))] for page_num in range(3, 10)
    }
    log = fetch(script, requests_per_pass=30)
    assert [url for url, status, _ in request_timeline(log) if status == 200] == list(
        "123456789"
    )
    assert log.orderBy("response_id").collect() == log.orderBy("fetched_at").collect()


def test_persistent_throttling_raises_and_preserves_log(spark, fetch, tmp_path):
    with pytest.raises(rest.RateLimitError, match="3 times"):
        fetch({"1": [ok(to="2")], "2": [HttpResponse(429)]}, max_refusals=3)
    statuses = spark.read.parquet(str(tmp_path / "log")).select("status")
    assert_rows(statuses, zip([200, 429, 429, 429]))


def test_follows_relative_and_https_upgrade_links_and_reports_rejected_links(
    spark, tmp_path, caplog
):
    http_url = BASE_URL.replace("https", "http")
    links = {
        http_url + "1": BASE_URL + "a/2",
        BASE_URL + "a/2": "../3",
        BASE_URL + "3": http_url + "4",
    }
    script = {
        url: [HttpResponse(200, body=page(url, next=link))]
        for url, link in links.items()
    }
    seeds = frame(spark, "listing_id long, url string", [(7, http_url + "1")])
    log_path = str(tmp_path / "log")
    endpoint = EndpointConfig(
        FAKE_API_KEY, transport=partial(ScriptedTransport, script)
    )
    log = fetch_listings(seeds, endpoint, log_path)

    assert_rows(
        stage_figures(log, str(tmp_path / "raw")).records.select("set_num"), zip(links)
    )
    assert_rows(
        spark.read.parquet(rest.refused_links_path(log_path)),
        [(7, "../3", http_url + "4")],
    )
    assert "1 links were not followed" in caplog.text


def test_api_key_is_sent_but_omitted_from_repr(fetch):
    assert request_timeline(fetch({"1": [ok()]}, key="wrong", lanes=1)) == [
        ("1", 401, 0)
    ]
    assert FAKE_API_KEY not in repr(EndpointConfig(FAKE_API_KEY))


def test_lanes_reach_but_do_not_exceed_shared_rate_limit(fetch):
    seeds = {f"{n}/1": [ok(to=f"{n}/2")] for n in range(60)}
    script = seeds | {f"{n}/2": [ok()] for n in range(60)}
    requests = request_timeline(
        fetch(script, seeds, requests_per_second=10, open_listings=4)
    )

    assert sorted(url for url, _, _ in requests) == sorted(script)
    start_times = [ts for _, _, ts in requests]
    assert (
        max(
            sum(start <= ts <= start + 1 for ts in start_times) for start in start_times
        )
        == 10
    )
    time_by_url = {url: ts for url, _, ts in requests}
    assert all(time_by_url[f"{n}/2"] - time_by_url[f"{n}/1"] >= 1 for n in range(60))


def test_throttling_delays_other_listings_in_same_lane(fetch):
    requests = request_timeline(
        fetch({"1": [HttpResponse(429, "30"), ok()], "2": [ok()]}, ["1", "2"], lanes=1)
    )
    assert requests[:2] == [("1", 429, 0), ("2", 200, pytest.approx(30.05, abs=0.05))]


def test_throttling_delays_all_lanes(tmp_path):
    limiters = [
        SharedRateLimiter(tmp_path.as_uri(), n, 8, 10, ScriptedTransport({}))
        for n in range(8)
    ]
    for resume_at in (20, 30):
        limiters[3].hold_all(resume_at)
    assert all(30 <= limiter.wait_turn(0) < 31 for limiter in limiters)
    assert len(list(tmp_path.iterdir())) == 1


def test_all_lanes_honor_retry_after_with_system_clock(fetch):
    script = {str(n): [ok()] for n in range(32)} | {"0": [HttpResponse(429, "3"), ok()]}
    requests = request_timeline(fetch(script, script, transport=RealTimeTransport))
    (throttled_at,) = [ts for _, status, ts in requests if status == 429]
    assert len(requests) == 33
    assert not [ts for _, _, ts in requests if throttled_at < ts < throttled_at + 3]
    assert all(
        later[2] - earlier[2] >= 1 for earlier, later in zip(requests, requests[10:])
    )


@pytest.mark.parametrize(
    ("header", "seconds"),
    [("120", 120), ("1.5", 1.5), ("Thu, 01 Jan 1970 00:02:00 GMT", 20), ("-4", 0)]
    + [(header, 1) for header in (None, "", "soon", "inf", "nan")],
)
def test_retry_delay_parses_seconds_or_http_date(header, seconds):
    assert retry_delay(header, now=100.0, default=1.0) == seconds


def test_transport_returns_http_errors_as_responses_and_omits_api_key_from_redirects(
    monkeypatch,
):
    def fake_urlopen(request, timeout):
        assert (request.headers, request.unredirected_hdrs) == (
            {},
            {"Authorization": FAKE_API_KEY},
        )
        headers = Message()
        headers["Retry-After"] = "7"
        raise HTTPError(
            request.full_url, 429, "Too Many Requests", headers, BytesIO(b"slow down")
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    response = rest.HttpTransport().get(
        BASE_URL, {"Authorization": FAKE_API_KEY}, timeout=1
    )
    assert response == HttpResponse(429, "7", "slow down")
