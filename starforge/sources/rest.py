"""Fetch paginated listings from a live REST endpoint in parallel and write a response log.

Each page links to the next, so a listing is fetched sequentially and the parallelism is across
listings. Raw responses are persisted and :mod:`starforge.endpoint` reads the log, so downstream
retries and repeated actions never call the endpoint again.
"""

import heapq
import json
import logging
import math
import time
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from email.utils import parsedate_to_datetime
from hashlib import blake2b
from http import HTTPStatus
from http.client import HTTPException
from itertools import chain, count, islice
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote, urljoin, urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType

from starforge.operators.frames import filter_not_null
from starforge.schemas import API_RESPONSE_SCHEMA, BIGINT, STRING, schema_of
from starforge.session import pickle_module_by_value
from starforge.sources.rate_limit import SharedRateLimiter
from starforge.storage.files import Storage
from starforge.storage.scratch import Workspace, create_scratch_folder

pickle_module_by_value(__name__)

logger = logging.getLogger(__name__)

SEED_SCHEMA = schema_of(listing_id=BIGINT, url=STRING)
REFUSED_LINK_SCHEMA = schema_of(listing_id=BIGINT, url=STRING, link=STRING)

# Logged in place of an HTTP status on a timeout or connection error.
NETWORK_ERROR = 599

_OPEN_LISTING_SCHEMA = schema_of(
    due=DoubleType(),
    listing_id=BIGINT,
    url=STRING,
    link=STRING,
    visited=ArrayType(BIGINT),
    refusals=BIGINT,
)
_EVENT_SCHEMA = schema_of(
    response=API_RESPONSE_SCHEMA,
    refused_link=REFUSED_LINK_SCHEMA,
    still_open=_OPEN_LISTING_SCHEMA,
)
_BATCH_ROWS = 64


class RateLimitError(RuntimeError):
    """Raised when HTTP 429 retries are exhausted. Responses fetched so far remain in the log."""


class HttpResponse(NamedTuple):
    """The parts of an HTTP response that are logged."""

    status: int
    retry_after: str | None = None
    body: str | None = None


class HttpTransport:
    """Default HTTP client and clock. Replace it to add a proxy or to stub both in tests."""

    def get(self, url: str, headers: Mapping[str, str], timeout: float) -> HttpResponse:
        """Send a GET request. Headers are not forwarded on redirects."""
        request = urllib.request.Request(url)
        for name, value in headers.items():
            request.add_unredirected_header(name, value)
        try:
            response = urllib.request.urlopen(request, timeout=timeout)
        except HTTPError as error:
            response = error
        with response:
            body = response.read().decode(errors="replace")
            return HttpResponse(
                response.status, response.headers.get("Retry-After"), body
            )

    def now(self) -> float:
        """Return the current time in seconds since the epoch."""
        return time.time()

    def sleep(self, seconds: float) -> None:
        """Block for the given number of seconds."""
        time.sleep(seconds)


@dataclass(frozen=True)
class EndpointConfig:
    """Connection, concurrency and rate limit settings for the endpoint.

    ``requests_per_second`` is a cluster-wide limit shared by ``lanes`` parallel tasks. Each task
    interleaves up to ``open_listings`` listings, fetching others while one waits out its
    ``page_pause``. Responses are persisted every ``requests_per_pass`` requests per lane, which
    bounds what a failed task must refetch. The fetch fails once a page has returned HTTP 429
    ``max_refusals`` times.
    """

    key: str = field(repr=False)
    requests_per_second: float = 10.0
    lanes: int = 8
    open_listings: int = 64
    page_pause: float = 1.0
    requests_per_pass: int = 1_000
    max_refusals: int = 1_000
    timeout: float = 30.0
    transport: Callable[[], HttpTransport] = HttpTransport


def fetch_listings(
    seeds: DataFrame, endpoint: EndpointConfig, log_path: str
) -> DataFrame:
    """Fetch all pages of each seed (``listing_id``, ``url``) and write the response log.

    Pagination stops at a page without ``next``, at any status other than 200 or 429, or at an
    already visited link. Relative links are resolved for the request but logged verbatim. To avoid
    leaking the API key, links to another host or from https to http are not followed; they are
    written to :func:`refused_links_path`.
    """
    spark = seeds.sparkSession
    listings = seeds.select(*SEED_SCHEMA.names)
    progress_metrics = F.struct(
        F.count("still_open").alias("n_open"),
        F.count("refused_link").alias("n_refused"),
        F.zeroifnull(F.max("still_open.refusals")).alias("refusals"),
        F.max("still_open.due").alias("resume_at"),
    )
    n_refused, resume_at = 0, 0.0
    with Workspace(spark) as workspace:
        for pass_index in count():
            fetched_df = _fetch_pass(listings, endpoint, pass_index, resume_at)
            events, progress = workspace.hold_next(fetched_df, progress_metrics)
            mode = "append" if pass_index else "overwrite"
            _select_events(events, "response").write.parquet(log_path, mode)
            _select_events(events, "refused_link").write.parquet(
                refused_links_path(log_path), mode
            )
            n_refused += progress.n_refused
            if progress.refusals >= endpoint.max_refusals:
                raise RateLimitError(
                    f"A page was refused {progress.refusals} times; see {log_path}"
                )
            if not progress.n_open:
                break
            listings, resume_at = (
                _select_events(events, "still_open"),
                progress.resume_at,
            )
    if n_refused:
        report_path = refused_links_path(log_path)
        logger.warning("%d links were not followed; see %s", n_refused, report_path)
    return spark.read.schema(API_RESPONSE_SCHEMA).parquet(log_path)


def refused_links_path(log_path: str) -> str:
    """Return the path of the refused links report, next to the response log."""
    return f"{str(log_path).rstrip('/').removesuffix('.parquet')}_refused_links.parquet"


def partition_into_lanes(listings: DataFrame, num_lanes: int) -> DataFrame:
    """Deterministically hash-partition listings into exactly ``num_lanes`` partitions."""
    return listings.repartition(
        num_lanes, F.xxhash64("listing_id")
    ).sortWithinPartitions("url")


def retry_delay(header: str | None, now: float, default: float) -> float:
    """Parse a ``Retry-After`` header (seconds or an HTTP date) into a delay in seconds."""
    try:
        seconds = float(header)
    except (TypeError, ValueError):
        try:
            seconds = parsedate_to_datetime(header).timestamp() - now
        except (TypeError, ValueError):
            return default
    return max(seconds, 0.0) if math.isfinite(seconds) else default


@dataclass(order=True)
class _ListingState:
    due: float
    listing_id: int
    url: str
    link: str | None = field(default=None, compare=False)
    visited: set[int] = field(default=(), compare=False)
    refusals: int = 0

    def __post_init__(self):
        self.visited = set(self.visited)

    def may_follow(self, link: str) -> bool:
        """Return whether a link stays on the same host and uses the same scheme or https."""
        try:
            current = urlsplit(self.url)
            target = urlsplit(urljoin(self.url, link))
        except ValueError:
            return False
        is_same_host = target.netloc.lower() == current.netloc.lower()
        return is_same_host and target.scheme in (current.scheme, "https")

    def advance(self, link: str) -> bool:
        """Advance to the linked page and return whether it is unvisited."""
        self.visited.add(_url_hash(self.url))
        self.url, self.link, self.refusals = urljoin(self.url, link), link, 0
        return _url_hash(self.url) not in self.visited


def _url_hash(url: str) -> int:
    return int.from_bytes(
        blake2b(ascii(url).encode(), digest_size=8).digest(), signed=True
    )


def _extract_next_link(response: HttpResponse) -> str | None:
    try:
        link = (
            json.loads(response.body)["next"]
            if response.status == HTTPStatus.OK
            else None
        )
    except (KeyError, TypeError, ValueError):
        return None
    return link if isinstance(link, str) else None


def _select_events(events: DataFrame, event_type: str) -> DataFrame:
    return filter_not_null(events, event_type).select(f"{event_type}.*")


def _fetch_pass(
    listings: DataFrame, endpoint: EndpointConfig, pass_index: int, resume_at: float
) -> DataFrame:
    """Fetch the next batch of pages in every lane, starting no earlier than ``resume_at``."""
    spark = listings.sparkSession
    schema = to_arrow_schema(_EVENT_SCHEMA)
    limiter_uri = quote(
        Storage(spark).qualify(create_scratch_folder(spark)), safe=":/@"
    )

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lane = TaskContext.get().partitionId()
        transport = endpoint.transport()
        limiter = SharedRateLimiter(
            limiter_uri, lane, endpoint.lanes, endpoint.requests_per_second, transport
        )
        rows = (row for batch in batches for row in batch.to_pylist())
        pending = (_ListingState(**row | {"due": resume_at}) for row in rows)
        first_id = (pass_index * endpoint.lanes + lane) * endpoint.requests_per_pass + 1
        events = _fetch_lane(pending, endpoint, transport, limiter, first_id)
        while chunk := list(islice(events, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return partition_into_lanes(listings, endpoint.lanes).mapInArrow(
        fetch_partition, _EVENT_SCHEMA
    )


def _fetch_lane(
    pending: Iterator[_ListingState],
    endpoint: EndpointConfig,
    transport: HttpTransport,
    limiter: SharedRateLimiter,
    first_id: int,
) -> Iterator[dict]:
    """Yield one lane's responses and refused links, followed by its unfinished listings."""
    headers = {"Authorization": f"key {endpoint.key}"}
    active = sorted(islice(pending, endpoint.open_listings))
    for response_id in range(first_id, first_id + endpoint.requests_per_pass):
        if not active or active[0].refusals >= endpoint.max_refusals:
            break
        listing = heapq.heappop(active)
        sent_at = limiter.wait_turn(listing.due)
        try:
            response = transport.get(listing.url, headers, endpoint.timeout)
        except (OSError, HTTPException):
            response = HttpResponse(NETWORK_ERROR)

        now = transport.now()
        should_requeue = response.status == HTTPStatus.TOO_MANY_REQUESTS
        listing.due = now + endpoint.page_pause
        if should_requeue:
            # The rate limit applies per API key, not per listing, so all lanes back off.
            listing.due = max(
                listing.due, now + retry_delay(response.retry_after, now, 0.0)
            )
            listing.refusals += 1
            limiter.hold_all(listing.due)
        page = {"listing_id": listing.listing_id, "url": listing.link or listing.url}
        metadata = {"response_id": response_id, "fetched_at": int(sent_at * 1_000_000)}
        yield {"response": page | metadata | response._asdict()}

        if link := _extract_next_link(response):
            if listing.may_follow(link):
                should_requeue = listing.advance(link)
            else:
                yield {"refused_link": page | {"link": link}}
        if next_listing := listing if should_requeue else next(pending, None):
            heapq.heappush(active, next_listing)
    for listing in chain(active, pending):
        yield {"still_open": vars(listing) | {"visited": sorted(listing.visited)}}
