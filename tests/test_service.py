"""Test downloads from the paginated API. HTTP calls are faked in memory; no sockets are opened."""

import base64
import io
import json
from functools import partial
from itertools import pairwise
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from fleetledger.errors import ConfigurationError, IncompleteDownloadError, LoginError
from fleetledger.plans.extract.download import download_feeds
from fleetledger.plans.extract.scan import extract_summary
from fleetledger.sinks.stored_table import VersionedTable
from fleetledger.sources import service
from fleetledger.sources.service import (
    PAUSE_SECONDS,
    ServiceClient,
    ServiceSettings,
    fetch_with_rate_limit,
    fetch_pages,
)
from tests.building import JANUARY
from tests.comparing import collect_sorted_tuples
from tests.stopping import stopped_before

SETTINGS = ServiceSettings(
    "https://service.invalid/v2/", "https://service.invalid/token"
)
REQUEST = {"customer_id": 7, "run_at": JANUARY, "feed": "coverage", "page_no": 3}


class FakeTransport:
    """Replay the responses queued in ``answers`` and record requests and sleep durations."""

    def __init__(self):
        self.answers = []
        self.requests = []
        self.pauses = []

    def open(self, request, timeout):
        assert timeout == 30
        self.requests.append(request)
        status, body = self.answers.pop(0)
        if status is None:
            raise TimeoutError
        if status >= 400:
            raise HTTPError(request.full_url, status, "", {}, io.BytesIO(body.encode()))
        return addinfourl(io.BytesIO(body.encode()), {}, request.full_url, status)


@pytest.fixture
def wire(monkeypatch):
    # The credentials and tokens in this file are dummy test values.
    monkeypatch.setenv(service.CLIENT_ID_ENV_VAR, "made-up-id")
    monkeypatch.setenv(service.CLIENT_SECRET_ENV_VAR, "made-up-secret")
    transport = FakeTransport()
    monkeypatch.setattr(service, "urlopen", transport.open)
    monkeypatch.setattr(service, "sleep", transport.pauses.append)
    monkeypatch.setattr(service, "time", lambda: float(sum(transport.pauses)))
    return transport


def make_token_response(access_token):
    return 200, json.dumps({"access_token": access_token})


def test_page_requests_reuse_access_token(wire):
    wire.answers += [
        make_token_response("first"),
        (200, "ñ"),
        (503, "busy"),
        (None, None),
    ]
    client = ServiceClient(SETTINGS)
    assert [client.get_page(REQUEST) for _ in range(3)] == [
        (200, "ñ"),
        (503, "busy"),
        (None, None),
    ]

    token_request, page_request, *_ = wire.requests
    assert (token_request.get_method(), token_request.data) == (
        "POST",
        b"grant_type=client_credentials",
    )
    assert (
        base64.b64decode(token_request.get_header("Authorization").split()[1])
        == b"made-up-id:made-up-secret"
    )
    assert page_request.full_url == (
        "https://service.invalid/v2/contracts/coverage?customerId=7&page=3&rows=100"
    )
    assert page_request.get_header("Authorization") == "Bearer first"


def test_expired_token_is_refreshed(wire):
    wire.answers += [
        make_token_response("first"),
        (401, "expired"),
        make_token_response("second"),
        (200, "{}"),
    ]
    assert ServiceClient(SETTINGS).get_page(REQUEST) == (200, "{}")
    assert wire.requests[-1].get_header("Authorization") == "Bearer second"


def test_requests_are_rate_limited_and_back_off_when_throttled(wire):
    ok_response = 200, '{"data": [{}]}'
    wire.answers += [
        make_token_response("first"),
        ok_response,
        (429, ""),
        (429, ""),
        ok_response,
        (None, None),
        ok_response,
    ]
    assert (
        len(
            list(
                fetch_with_rate_limit(
                    ServiceClient(SETTINGS), [REQUEST] * 6, PAUSE_SECONDS
                )
            )
        )
        == 6
    )
    assert wire.pauses == [1, 2, 4, 1, 1]


def test_rate_limit_applies_per_feed(wire):
    wire.answers += [make_token_response("first"), *[(200, '{"data": [{}]}')] * 4]
    requests = [REQUEST, REQUEST | {"feed": "hardware"}] * 2
    assert (
        len(
            list(
                fetch_with_rate_limit(ServiceClient(SETTINGS), requests, PAUSE_SECONDS)
            )
        )
        == 4
    )
    assert wire.pauses == [1]


def test_invalid_or_missing_credentials_raise_descriptive_errors(wire, monkeypatch):
    wire.answers.append((401, '{"error": "invalid_client"}'))
    with pytest.raises(LoginError, match="401"):
        ServiceClient(SETTINGS).get_page(REQUEST)
    monkeypatch.delenv(service.CLIENT_SECRET_ENV_VAR)
    with pytest.raises(ConfigurationError, match=service.CLIENT_SECRET_ENV_VAR):
        ServiceClient(SETTINGS).get_page(REQUEST)


def make_downloader(
    spark, output_dir, respond, customers=(1,), pause_seconds=0, **options
):
    """Return a callable that downloads the hardware feed from a fake API.

    ``respond`` maps a request's fields to its HTTP status, record count and total page count.
    """

    class FakeClient:
        def get_page(self, request):
            status, record_count, total_pages = respond(**request)
            page = {
                "data": [{"serialNumber": "S"}] * record_count,
                "pagination": {"pages": total_pages},
            }
            return status, json.dumps(page)

    runs_df = spark.createDataFrame(
        [(n, JANUARY) for n in customers], "customer_id long, run_at timestamp_ntz"
    )
    fetch = partial(
        fetch_pages, connect=FakeClient, connections=4, pause_seconds=pause_seconds
    )
    return partial(
        download_feeds, runs_df, fetch, str(output_dir), ["hardware"], **options
    )


def test_outage_is_reported_and_rerun_completes_feed(spark, tmp_path):
    def respond_with_outage(page_no, attempts, **_):
        return (503 if page_no == 2 and attempts < 3 else 200), 1, 3

    download = make_downloader(spark, tmp_path, respond_with_outage)
    report_path = f"{tmp_path}/download_report"
    columns = ("feed", "stop_reason", "records_kept", "pages_due")
    with pytest.raises(
        IncompleteDownloadError, match="hardware failed in 1 runs with 1 pages due"
    ):
        download()
    assert collect_sorted_tuples(
        VersionedTable(spark, report_path).read(), *columns
    ) == [("hardware", "failed", 1, 1)]
    assert download().count() == 6
    assert collect_sorted_tuples(
        VersionedTable(spark, report_path).read(), *columns
    ) == [("hardware", "last_page", 3, 0)]


def test_pagination_stops_at_first_empty_page(spark, tmp_path):
    def respond_with_empty_page(customer_id, page_no, **_):
        return 200, int(page_no != customer_id), 500

    responses_df = make_downloader(
        spark, tmp_path, respond_with_empty_page, customers=(1, 3)
    )()
    assert collect_sorted_tuples(responses_df, "customer_id", "page_no") == [
        (1, 1),
        (3, 1),
        (3, 2),
        (3, 3),
    ]


def test_feed_rate_limit_is_enforced_across_connections_and_waves(spark, tmp_path):
    def respond_with_throttling(page_no, attempts, **_):
        return (429 if page_no == 3 and attempts < 2 else 200), 1, 3

    responses_df = make_downloader(
        spark, tmp_path, respond_with_throttling, pause_seconds=PAUSE_SECONDS
    )()
    fetch_times, pauses = zip(
        *collect_sorted_tuples(responses_df, "fetched_at", "pause")
    )
    assert pauses == (1, 1, 2, 4, 1)
    gaps = [
        (later - earlier).total_seconds() for earlier, later in pairwise(fetch_times)
    ]
    assert all(gap >= pause for gap, pause in zip(gaps, pauses))


def test_interrupted_download_resumes_and_retries_failed_pages(spark, tmp_path):
    def respond(customer_id, page_no, attempts, **_):
        """Serve customer 1 three pages (one flaky), return 403 for 2, and time out for 3."""
        flaky_status = 503 if (page_no, attempts) == (2, 0) else 200
        return {1: flaky_status, 2: 403, 3: None}[customer_id], 1, 3

    download = make_downloader(
        spark,
        tmp_path,
        respond,
        (1, 2, 3),
        max_attempts=2,
        pages_per_wave=2,
        allow_incomplete=True,
    )
    with stopped_before("wave=3", "fleetledger.plans.extract.download"):
        download()
    responses = collect_sorted_tuples(
        download(), "customer_id", "page_no", "response_id", "http_status"
    )

    assert len({response_id for _, _, response_id, _ in responses}) == len(responses)
    assert [
        (customer, page_no, status) for customer, page_no, _, status in responses
    ] == [
        *[(1, 1, 200), (1, 2, 503), (1, 2, 200), (1, 3, 200)],
        *[(2, 1, 403)] * 2,
        *[(3, 1, None)] * 3,
    ]
    summary = collect_sorted_tuples(
        extract_summary(spark, str(tmp_path)),
        "customer_id",
        "stop_reason",
        "records_kept",
    )
    assert summary == [(1, "last_page", 3), (2, "failed", 0), (3, "failed", 0)]
