"""Rate-limited HTTP requests from Spark tasks."""

import logging
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from http.client import HTTPException
from typing import Self
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import Column, DataFrame

from molinete.schemas import INT, TEXT, struct

log = logging.getLogger(__name__)

DEFAULT_TIMEOUT = 30.0

Transport = Callable[[str, float], tuple[int, str]]


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return its status and body. HTTP error statuses do not raise."""
    try:
        with urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, error.read().decode(errors="replace")


@dataclass(frozen=True)
class Endpoint:
    """An HTTP endpoint and its rate limit settings.

    At most `connections` tasks call it concurrently, each sleeping `pause` seconds after a call.
    This caps the rate at `connections / pause` requests per second regardless of cluster size.
    """

    url: str
    pause: float = 0.05
    timeout: float | None = None
    connections: int = 1
    transport: Transport = http_get

    def with_default_timeout(self, seconds: float) -> Self:
        """Return a copy that uses `seconds` as its timeout unless `timeout` is already set."""
        return replace(self, timeout=self.timeout or seconds)

    def address(self, params: Mapping[str, object]) -> str:
        """Build a request URL. Parameters fill `{name}` placeholders or go in the query string."""
        url, query = self.url, {}
        for name, value in params.items():
            if f"{{{name}}}" in url:
                url = url.replace(f"{{{name}}}", quote(str(value), safe=""))
            else:
                query[name] = value
        return f"{url}{'&' if '?' in url else '?'}{urlencode(query)}" if query else url

    def call(self, params: Mapping[str, object]) -> tuple[int | None, str | None]:
        """Send a request and return its status and body, both None on timeout or connection error."""
        try:
            return self.transport(self.address(params), self.timeout or DEFAULT_TIMEOUT)
        except (OSError, HTTPException) as error:
            log.warning("No response for %s: %r", dict(params), error)
            return None, None
        finally:
            time.sleep(self.pause)


def fetch(
    requests: DataFrame, endpoint: Endpoint, params: Mapping[str, Column]
) -> DataFrame:
    """Call the endpoint once per row, adding `http_status` and `body` columns.

    Every Spark action on the result repeats the calls, so materialize it before use.
    """
    param_exprs = {f"_{name}": value.cast(TEXT) for name, value in params.items()}
    param_names = list(params)
    param_cols = list(param_exprs)

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            responses = [
                endpoint.call(dict(zip(param_names, values)))
                for values in batch[param_cols].itertuples(index=False)
            ]
            yield batch.drop(columns=param_cols).assign(
                http_status=pd.array(
                    [status for status, _ in responses], dtype="Int32"
                ),
                body=[body for _, body in responses],
            )

    partitioned = requests.withColumns(param_exprs).repartition(
        endpoint.connections, *param_cols
    )
    return partitioned.mapInPandas(
        fetch_partition, struct(requests.schema, http_status=INT, body=TEXT)
    )
