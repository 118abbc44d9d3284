"""Tests for service clients: error handling, restarts, rate limiting and pagination."""

import io
import random
import time
from datetime import date
from urllib.error import HTTPError

import pytest

from molinete.operators.paging import read_listings
from molinete.operators.weather import parse_readings
from molinete.schemas import GAZETTEER_PAGES
from molinete.sources.listing_service import LiveListingService, RecordedListingService
from molinete.sources.weather_service import (
    LiveWeatherService,
    Period,
    CachedWeatherService,
)
from molinete.sources.web import Endpoint, http_get
from tests.fake_services import FakeListingService, FakeWeatherService, endpoint
from tests.helpers import to_multiset
from tests.odd_tables import NOON, make_page_body

PERIOD = Period(date(2024, 2, 28), date(2024, 3, 1))
RECORDS = [(f"{i:03}", "P", f"M{i}", -30.0, -60.0) for i in range(23)]


@pytest.fixture
def requests(spark):
    points = [(-1.0, -60.0), (-2.0, -60.0), (-3.0, -60.0), (-1.0, -60.0), (None, -60.0)]
    return PERIOD.requests(spark.createDataFrame(points, "lat double, lon double"))


def make_cached_weather_service(service, tmp_path, **kwargs):
    return CachedWeatherService(
        LiveWeatherService(endpoint(service)), str(tmp_path / "store"), **kwargs
    )


def test_each_point_is_requested_once_across_multiple_actions(requests, tmp_path):
    service = FakeWeatherService(tmp_path / "calls")
    responses_df = make_cached_weather_service(service, tmp_path, instalments=2).answer(
        requests
    )
    assert responses_df.count() == 3
    assert parse_readings(responses_df).count() == 9
    assert len(service.calls()) == 3
    assert {
        "latitude": "-1.0",
        "longitude": "-60.0",
        "start_date": "2024-02-28",
        "end_date": "2024-03-01",
        "daily": "temperature_2m_max,temperature_2m_min,precipitation_sum,windspeed_10m_max",
        "timezone": "America/Argentina/Mendoza",
    } in service.calls()


def test_failures_return_error_rows_and_only_failed_requests_are_retried(
    requests, tmp_path
):
    flaky_service = FakeWeatherService(
        tmp_path / "first", refused=(-2.0,), silent=(-3.0,)
    )
    responses_df = make_cached_weather_service(flaky_service, tmp_path).answer(requests)
    assert dict(responses_df.select("lat", "error").collect()) == {
        -1.0: None,
        -2.0: "HTTP 429",
        -3.0: "no response",
    }

    recovered_service = FakeWeatherService(tmp_path / "second")
    responses_df = make_cached_weather_service(recovered_service, tmp_path).answer(
        requests
    )
    assert to_multiset(responses_df.select("error")) == {(None,): 3}
    assert sorted(call["latitude"] for call in recovered_service.calls()) == [
        "-2.0",
        "-3.0",
    ]


def test_readings_are_empty_and_keep_schema_when_all_requests_fail(requests, tmp_path):
    unavailable_service = FakeWeatherService(
        tmp_path / "calls", silent=(-1.0, -2.0, -3.0)
    )
    readings_df = parse_readings(
        make_cached_weather_service(unavailable_service, tmp_path).answer(requests)
    )
    assert readings_df.collect() == []
    assert ("tmax", "double") in readings_df.dtypes


def test_endpoint_forwards_timeout_and_throttles_calls():
    service = Endpoint(
        "x/{year}?key=1", transport=lambda url, timeout: (200, f"{url} {timeout}")
    )
    start_time = time.monotonic()
    assert service.call({"year": 2024, "name": "a b"}) == (
        200,
        "x/2024?key=1&name=a+b 30.0",
    )
    assert time.monotonic() - start_time >= 0.05


def test_http_get_returns_error_status_without_raising(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(
            url, 429, "Too Many Requests", None, io.BytesIO("más tarde".encode())
        )

    monkeypatch.setattr("molinete.sources.web.urlopen", raise_http_error)
    assert http_get("https://service.invalid/", timeout=1) == (429, "más tarde")


def test_date_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before"):
        Period(PERIOD.end, PERIOD.start)


@pytest.mark.parametrize("longest", [3, 5, 100])
def test_live_pagination_reads_each_record_once_despite_short_pages(spark, longest):
    service = LiveListingService(
        spark, endpoint(FakeListingService(RECORDS, longest)), page_size=5
    )
    records_df, aborted_df = read_listings(service)
    assert sorted(records_df.collect()) == [
        (0, n, *record) for n, record in enumerate(RECORDS)
    ]
    assert aborted_df.collect() == []


@pytest.mark.parametrize("offset", [0, 10])
def test_failed_page_aborts_listing(spark, offset):
    service = LiveListingService(
        spark, endpoint(FakeListingService(RECORDS, broken_at=offset)), page_size=5
    )
    records_df, aborted_df = read_listings(service)
    assert records_df.collect() == []
    assert to_multiset(aborted_df) == {(0, offset): 1}


def test_recorded_pagination_matches_sequential_reader(spark):
    rng, total = random.Random(3), 60
    page_sizes = {
        (listing_id, offset): rng.choices([0, 1, 2, 3], [1, 40, 40, 40])[0]
        for listing_id in range(12)
        for offset in range(total + 5)
        if rng.random() < 0.98
    }
    expected_positions, expected_failures = [], []
    for listing_id in range(12):
        offset = 0
        while offset < total and page_sizes.get((listing_id, offset)):
            offset += page_sizes[listing_id, offset]
        if offset < total and (listing_id, offset) not in page_sizes:
            expected_failures.append((listing_id, offset))
        else:
            expected_positions += [(listing_id, position) for position in range(offset)]

    attempts = [
        (attempt_id, *key, NOON, 200, make_page_body(RECORDS[:size], total))
        for attempt_id, (key, size) in enumerate(page_sizes.items())
    ]
    listings = read_listings(
        RecordedListingService(spark.createDataFrame(attempts, GAZETTEER_PAGES))
    )
    assert expected_failures and expected_positions
    assert (
        sorted(listings.records.select("listing_id", "position").collect())
        == expected_positions
    )
    assert sorted(listings.aborted.collect()) == expected_failures
