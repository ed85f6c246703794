"""Call a flight-tracking service from the executors."""

import http.client
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.runtime.shipping import ship_library

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429
DEFAULT_WAIT_SECONDS = 60

REQUEST_KEY = ("run_id", "batch_no", "snapshot_epoch")
# Each response includes its request's key and `question`, which describes the requested routes and filters.
RESPONSE_SCHEMA = (
    "run_id bigint, batch_no int, snapshot_epoch bigint, question string, "
    "retried boolean, waited_seconds int, status int, retry_after int, body string"
)

# Maps request columns to the service's query parameters.
QUERY_PARAMETERS = {
    "snapshot_epoch": "timestamp",
    "route_list": "routes",
    "record_limit": "limit",
    "bounds": "bounds",
    "operating_as": "operating_as",
    "painted_as": "painted_as",
    "flights": "flights",
    "callsigns": "callsigns",
    "registrations": "registrations",
}


class ServiceResponse(NamedTuple):
    """The response to a single request. `status` is None after a timeout."""

    status: int | None
    body: str | None = None
    retry_after: int | None = None


# Sends a single request. Receives the request's columns plus `attempt`, which is 1 or 2.
Transport = Callable[[dict[str, Any]], ServiceResponse]


def fetch_snapshots(
    requests: DataFrame,
    transport: Transport,
    parallelism: int = 4,
    sleep: Callable[[int], Any] = time.sleep,
) -> DataFrame:
    """Fetch one response per request, with at most `parallelism` concurrent calls.

    A rate-limited request is retried once after its Retry-After delay. Failures are returned as rows. Every action
    on the result calls the service again, so write it once and read it back from storage.
    """
    ship_library(requests.sparkSession)
    schema = StructType.fromDDL(RESPONSE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def send_request(request: dict[str, Any], attempt: int) -> tuple:
        try:
            return tuple(transport({**request, "attempt": attempt}))
        except (OSError, http.client.HTTPException):
            return None, None, None

    def fetch_with_retry(request: dict[str, Any]) -> dict[str, Any]:
        status, body, retry_after = send_request(request, 1)
        should_retry = status == HTTP_TOO_MANY_REQUESTS
        wait_seconds = 0
        if should_retry:
            wait_seconds = (
                DEFAULT_WAIT_SECONDS if retry_after is None else max(retry_after, 0)
            )
            sleep(wait_seconds)
            status, body, retry_after = send_request(request, 2)
        return dict(
            request,
            retried=should_retry,
            waited_seconds=wait_seconds,
            status=status,
            retry_after=retry_after,
            body=body,
        )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(
                    [fetch_with_retry(request)], arrow_schema
                )

    return requests.repartition(parallelism, *REQUEST_KEY).mapInArrow(
        fetch_partition, schema
    )


@dataclass(frozen=True)
class HttpTransport:
    """A transport that sends each request as an HTTP GET with query parameters."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60

    def __call__(self, request: dict[str, Any]) -> ServiceResponse:
        query = {
            name: request[key]
            for key, name in QUERY_PARAMETERS.items()
            if request.get(key) is not None
        }
        query = json.loads(request.get("parameters") or "{}") | query
        http_request = urllib.request.Request(
            f"{self.url}?{urllib.parse.urlencode(query)}", headers=dict(self.headers)
        )
        try:
            response = urllib.request.urlopen(
                http_request, timeout=self.timeout_seconds
            )
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            retry_after = response.headers.get("Retry-After", "")
            body = response.read().decode("utf-8", "replace")
            return ServiceResponse(
                response.status,
                body,
                int(retry_after) if retry_after.isdecimal() else None,
            )
