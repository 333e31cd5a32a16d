"""HTTP requests made on executors to fetch pages and call a hosted model."""

import time
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from cutline.sizing import repartition_for_compute

Fetcher = Callable[[str], bytes]

_TIMEOUT_SECONDS = 30
_PAUSES_SECONDS = (1, 4)
_TOO_MANY_REQUESTS = 429
_RESPONSE_SCHEMA = pa.schema(
    {"fetched_at": pa.timestamp("us", "UTC"), "body": pa.binary(), "error": pa.string()}
)


def _send_with_retries(request: Request) -> bytes:
    """Send a request and return the response body, retrying transient failures with backoff."""
    if request.type not in ("http", "https"):
        raise ValueError(f"not a web address: {request.full_url}")
    retry_delays = list(_PAUSES_SECONDS)
    while True:
        try:
            with urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
                return response.read()
        except (OSError, HTTPException) as error:
            is_client_error = isinstance(error, HTTPError) and error.code < 500
            if not retry_delays or (
                is_client_error and error.code != _TOO_MANY_REQUESTS
            ):
                raise
        time.sleep(retry_delays.pop(0))


def http_get(url: str) -> bytes:
    """Fetch a page as raw bytes."""
    return _send_with_retries(Request(url))


def http_score(endpoint: str, body: str, token: str | None) -> str:
    """Post a JSON body to a hosted model. With ``endpoint`` bound, this is a ``Scorer``."""
    request = Request(endpoint, body.encode(), {"Content-Type": "application/json"})
    if token:
        request.add_unredirected_header("Authorization", f"Bearer {token}")
    return _send_with_retries(request).decode()


def fetch_pages(urls: DataFrame, fetch: Fetcher = http_get) -> DataFrame:
    """Fetch each ``url``, adding ``fetched_at`` and either ``body`` or ``error``.

    Every evaluation repeats the requests, so materialize the result before reusing it.
    """

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.unify_schemas([batch.schema, _RESPONSE_SCHEMA])
            for page in batch.to_pylist():
                try:
                    page["body"] = fetch(page["url"])
                except (OSError, HTTPException, ValueError) as error:
                    page["error"] = f"{type(error).__name__}: {error}"
                page["fetched_at"] = datetime.now(UTC)
                yield pa.RecordBatch.from_pylist([page], schema)

    schema = StructType([*urls.schema, *from_arrow_schema(_RESPONSE_SCHEMA)])
    return repartition_for_compute(urls, "url").mapInArrow(fetch_batches, schema)
