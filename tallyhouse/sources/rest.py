"""Fetch a paginated REST resource in parallel on the executors."""

from __future__ import annotations

import http.client
import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from itertools import count, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

# This is the only Python module that executors run. Pickle it by value so they don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCAN_SCHEMA = "scan_id bigint, endpoint string, from_ts timestamp_ntz"
RESPONSE_SCHEMA = f"{SCAN_SCHEMA}, page_offset bigint, http_status int, body string"
_ARROW_SCHEMA = pa.schema(
    {
        "scan_id": pa.int64(),
        "endpoint": pa.string(),
        "from_ts": pa.timestamp("us"),
        "page_offset": pa.int64(),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)
_PAGES_PER_BATCH = 200

# The server-side sort field for each endpoint.
SORT_FIELDS = {"couriers": "_id", "restaurants": "_id", "deliveries": "delivery_id"}

# The status recorded when the service could not be reached at all.
UNREACHABLE_STATUS = 599


class PageRequest(NamedTuple):
    """A request for one page of an endpoint scan, with an optional lower time bound."""

    scan_id: int
    endpoint: str
    from_ts: datetime | None
    page_offset: int
    page_size: int


Transport = Callable[[PageRequest], tuple[int, str | None]]


@dataclass(frozen=True)
class HttpTransport:
    """HTTP client for the courier service. Retries with backoff on 429, 5xx and connection errors."""

    base_url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30
    retry_waits: tuple[float, ...] = (1, 4, 16)

    def url(self, request: PageRequest) -> str:
        """Build the URL for a page. Server-side sorting keeps offsets consistent across requests."""
        query = {
            "sort_field": SORT_FIELDS[request.endpoint],
            "sort_direction": "asc",
            "limit": request.page_size,
            "offset": request.page_offset,
        }
        if request.from_ts is not None:
            query["from"] = request.from_ts.isoformat(" ", "seconds")
        return f"{self.base_url}/{request.endpoint}?{urllib.parse.urlencode(query)}"

    def __call__(self, request: PageRequest) -> tuple[int, str | None]:
        """Fetch a page with retries and return the status and body of the last attempt."""
        status, body = self._get(request)
        for delay in self.retry_waits:
            if status != 429 and status < 500:
                break
            time.sleep(delay)
            status, body = self._get(request)
        return status, body

    def _get(self, request: PageRequest) -> tuple[int, str | None]:
        http_request = urllib.request.Request(
            self.url(request), headers=dict(self.headers)
        )
        try:
            with urllib.request.urlopen(
                http_request, timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode(errors="replace")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode(errors="replace")
        except (OSError, http.client.HTTPException):
            return UNREACHABLE_STATUS, None


def fetch_pages(
    scans_df: DataFrame,
    transport: Transport,
    page_size: int,
    readers: int,
    overlap: int = 0,
) -> DataFrame:
    """Fetch the pages of each scan in `scans_df` (scan_id, endpoint, from_ts), including error responses.

    Reader r of a scan requests pages r, r + readers, ... until one is empty or fails, so the total record count
    isn't needed up front. Consecutive pages overlap by `overlap` records.
    Every evaluation calls the service again, so materialize the result before using it.
    """

    def iter_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for scan in (row for batch in batches for row in batch.to_pylist()):
            for page in count(scan.pop("reader"), readers):
                offset = page * (page_size - overlap)
                status, body = transport(
                    PageRequest(**scan, page_offset=offset, page_size=page_size)
                )
                yield {
                    **scan,
                    "page_offset": offset,
                    "http_status": status,
                    "body": body,
                }
                if status >= 400 or not _has_records(body):
                    break

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        responses = iter_responses(batches)
        while chunk := list(islice(responses, _PAGES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _ARROW_SCHEMA)

    readers_df = scans_df.select(
        "scan_id",
        "endpoint",
        "from_ts",
        explode(lit(list(range(readers)))).alias("reader"),
    )
    num_partitions = max(scans_df.sparkSession.sparkContext.defaultParallelism, readers)
    sorted_df = readers_df.repartitionByRange(
        num_partitions, "scan_id", "endpoint", "reader"
    ).sortWithinPartitions("scan_id")
    return sorted_df.mapInArrow(fetch_partition, RESPONSE_SCHEMA)


def _has_records(body: str | None) -> bool:
    try:
        page = json.loads(body or "")
    except ValueError:
        return False
    return isinstance(page, list) and bool(page)
