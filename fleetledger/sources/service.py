"""Fetch pages from the inventory API on the executors."""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from http import HTTPStatus
from http.client import HTTPException
from itertools import batched
from time import sleep, time
from typing import Any
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetledger.errors import ConfigurationError, LoginError
from fleetledger.shipping import ship_package
from fleetledger.sources.catalog import FEEDS, PAGE_KEY, RUN_FEED_KEY

CLIENT_ID_ENV_VAR = "FLEETLEDGER_CLIENT_ID"
CLIENT_SECRET_ENV_VAR = "FLEETLEDGER_CLIENT_SECRET"

PAUSE_SECONDS = 1.0
_MAX_BACKOFF_SECONDS = 60
_RESPONSES_PER_BATCH = 200

# Requests are rate limited per customer and feed.
RATE_LIMIT_KEY = ("customer_id", "feed")

# HTTP status and body; both are None if no response was received.
HttpResult = tuple[int | None, str | None]


@dataclass(frozen=True)
class ServiceSettings:
    """API endpoints and request options. Credentials are read from environment variables."""

    base_url: str
    token_url: str
    page_size: int = 100
    timeout_seconds: float = 30.0


class ServiceClient:
    """An HTTP client for the inventory API, with its own OAuth2 client-credentials token."""

    def __init__(self, settings: ServiceSettings):
        self.settings = settings
        self._token: str | None = None

    def get_page(self, request: Mapping[str, Any]) -> HttpResult:
        """Fetch the page identified by ``customer_id``, ``feed`` and ``page_no``.

        On HTTP 401, refresh the token and retry once.
        """
        query = urlencode(
            {
                "customerId": request["customer_id"],
                "page": request["page_no"],
                "rows": self.settings.page_size,
            }
        )
        url = f"{self.settings.base_url.rstrip('/')}/{FEEDS[request['feed']].endpoint}?{query}"
        status, body = self._get(url)
        if status == HTTPStatus.UNAUTHORIZED:
            self._token = None
            status, body = self._get(url)
        return status, body

    def log_in(self) -> str:
        """Exchange the client credentials in this process's environment for a bearer token."""
        try:
            credentials = (
                f"{os.environ[CLIENT_ID_ENV_VAR]}:{os.environ[CLIENT_SECRET_ENV_VAR]}"
            )
        except KeyError as error:
            raise ConfigurationError(f"set {error.args[0]} on the executors") from None
        request = Request(
            self.settings.token_url, data=b"grant_type=client_credentials"
        )
        encoded = base64.b64encode(credentials.encode()).decode()
        request.add_unredirected_header("Authorization", f"Basic {encoded}")
        status, body = self.send(request)
        try:
            return json.loads(body)["access_token"]
        except (KeyError, TypeError, ValueError):
            raise LoginError(
                f"the service gave no token (HTTP status {status})"
            ) from None

    def send(self, request: Request) -> HttpResult:
        """Send one HTTP request, verifying certificates. HTTP errors are returned, not raised."""
        try:
            try:
                response = urlopen(request, timeout=self.settings.timeout_seconds)
            except HTTPError as error_response:
                response = error_response
            with response:
                return response.status, response.read().decode(errors="replace")
        except (OSError, HTTPException):
            return None, None

    def _get(self, url: str) -> HttpResult:
        self._token = self._token or self.log_in()
        request = Request(url, headers={"Accept": "application/json"})
        request.add_unredirected_header("Authorization", f"Bearer {self._token}")
        return self.send(request)


def _is_empty_page(status: int | None, body: str | None) -> bool:
    try:
        page = json.loads(body) if status < HTTPStatus.BAD_REQUEST else None
    except (TypeError, ValueError, RecursionError):
        return False
    if not isinstance(page, dict):
        return False
    items = page.get("data")
    return not isinstance(items, list) or not any(
        isinstance(item, dict) for item in items
    )


def fetch_with_rate_limit(
    client: ServiceClient, requests: Iterable[Mapping[str, Any]], pause_seconds: float
) -> Iterator[dict[str, Any]]:
    """Send the requests in order, rate limited per customer and feed, and yield the responses.

    HTTP 429 triggers exponential backoff for that feed, which also blocks the other feeds. Each
    response includes the feed's ``pause`` and ``not_before``, the earliest time for its next
    request. A request may carry these over from an earlier response. After an empty page, the
    remaining requests for that run and feed are skipped.
    """
    rate_limits = {}
    exhausted_feeds = set()
    backoff_until = 0.0
    for request in requests:
        feed_key, run_feed_key = (
            tuple(request[name] for name in key)
            for key in (RATE_LIMIT_KEY, RUN_FEED_KEY)
        )
        if run_feed_key in exhausted_feeds:
            continue
        rate_limit = rate_limits.get(feed_key, request)
        if (
            wait_seconds := max(backoff_until, rate_limit.get("not_before") or 0)
            - time()
        ) > 0:
            sleep(wait_seconds)
        status, body = client.get_page(request)
        now, pause = time(), pause_seconds
        if status == HTTPStatus.TOO_MANY_REQUESTS:
            pause = min(
                2 * (rate_limit.get("pause") or pause_seconds), _MAX_BACKOFF_SECONDS
            )
            backoff_until = now + pause
        if _is_empty_page(status, body):
            exhausted_feeds.add(run_feed_key)
        rate_limits[feed_key] = {"pause": pause, "not_before": now + pause}
        metadata = {
            "fetched_at": datetime.fromtimestamp(now, timezone.utc),
            "http_status": status,
        }
        yield {**request, **metadata, "body": body, **rate_limits[feed_key]}


def fetch_pages(
    requests: DataFrame,
    connect: Callable[[], ServiceClient],
    connections: int,
    pause_seconds: float = PAUSE_SECONDS,
) -> DataFrame:
    """Fetch the requested pages with :func:`fetch_with_rate_limit` and return the responses.

    Requests are partitioned by customer and feed into ``connections`` tasks, each with a client
    from ``connect``. A task fetches its feeds round-robin by page, so one feed's pause overlaps
    with requests for the others. Every action on the result calls the API again, so write it once
    and read it back.
    """
    schema = StructType.fromDDL(
        f"{requests.select(*PAGE_KEY).schema.toDDL()}, fetched_at timestamp_ntz, http_status int, "
        "body string, pause double, not_before double"
    )
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_requests = (request for batch in batches for request in batch.to_pylist())
        for responses in batched(
            fetch_with_rate_limit(connect(), page_requests, pause_seconds),
            _RESPONSES_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(list(responses), arrow_schema)

    ship_package(requests.sparkSession)
    partitioned = requests.repartition(
        connections, *RATE_LIMIT_KEY
    ).sortWithinPartitions("page_no", *RUN_FEED_KEY)
    return partitioned.mapInArrow(fetch_partition, schema)
