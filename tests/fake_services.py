"""Fake web services that return synthetic responses without network access."""

import json
from dataclasses import dataclass
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

from molinete.sources.web import Endpoint, Transport
from tests.odd_tables import make_page_body


def endpoint(transport: Transport, path: str = "", connections: int = 2) -> Endpoint:
    """Create an endpoint backed by `transport`, with no delay between requests."""
    url = f"https://service.invalid/{path}"
    return Endpoint(url, pause=0, connections=connections, transport=transport)


def _parse_query_params(url: str) -> dict[str, str]:
    return dict(parse_qsl(urlsplit(url).query))


@dataclass(frozen=True)
class FakeWeatherService:
    """Returns the requested latitude as every reading and logs each call to a file."""

    journal: Path
    refused: tuple[float, ...] = ()
    silent: tuple[float, ...] = ()

    def __call__(self, url: str, timeout: float) -> tuple[int, str]:
        params = _parse_query_params(url)
        with self.journal.open("a") as log_file:
            log_file.write(json.dumps(params) + "\n")
        lat = float(params["latitude"])
        if lat in self.silent:
            raise TimeoutError(timeout)
        if lat in self.refused:
            return 429, '{"error": true}'
        start, end = (
            date.fromisoformat(params[name]) for name in ("start_date", "end_date")
        )
        days = [
            str(start + timedelta(offset)) for offset in range((end - start).days + 1)
        ]
        readings = {metric: [lat] * len(days) for metric in params["daily"].split(",")}
        return 200, json.dumps({"daily": {"time": days, **readings}})

    def calls(self) -> list[dict[str, str]]:
        """Return the parameters of every logged call."""
        return [json.loads(line) for line in self.journal.read_text().splitlines()]


@dataclass(frozen=True)
class FakeListingService:
    """Serves pages of at most `longest` records and returns HTTP 500 at offset `broken_at`, if set."""

    records: list[tuple]
    longest: int = 5000
    broken_at: int | None = None

    def __call__(self, url: str, timeout: float) -> tuple[int, str]:
        params = _parse_query_params(url)
        start = int(params["inicio"])
        if start == self.broken_at:
            return 500, "<html>"
        stop = start + min(int(params["max"]), self.longest)
        return 200, make_page_body(self.records[start:stop], len(self.records))


def fake_holidays(url: str, timeout: float) -> tuple[int, str]:
    """Return May 1 as the only holiday for the year at the end of the URL."""
    holiday = {
        "fecha": f"{url[-4:]}-05-01",
        "tipo": "fijo",
        "nombre": "Día del Trabajo",
    }
    return 200, json.dumps([holiday], indent=2)


@dataclass(frozen=True)
class FakePlaceService:
    """Returns a hit for any name starting with `c` and logs each call and its timeout to a file."""

    journal: Path
    is_down: bool = False

    def __call__(self, url: str, timeout: float) -> tuple[int, str]:
        params = _parse_query_params(url)
        with self.journal.open("a") as log_file:
            log_file.write(json.dumps(params | {"timeout": timeout}) + "\n")
        if self.is_down:
            raise TimeoutError(timeout)
        name = params.get("nombre", "")
        hits = [
            ("7", params["provincia"], name.title(), -30.5, -60.25)
        ] * name.startswith("c")
        return 200, make_page_body(hits, len(hits))

    def calls(self) -> list[dict]:
        """Return the parameters of every logged call."""
        return [json.loads(line) for line in self.journal.read_text().splitlines()]
