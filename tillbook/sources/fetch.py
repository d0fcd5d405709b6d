"""Fetch feed URLs in parallel on the executors."""

import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WEB_SCHEMES = ("http", "https")
_READ_CHUNK_BYTES = 2**16
_RESPONSE_SCHEMA = pa.schema(
    {"http_status": pa.int32(), "body": pa.binary(), "error": pa.string()}
)


def _read_body(response, deadline: float) -> bytes:
    """Read the full body, enforcing ``deadline`` because socket timeouts reset on every byte."""
    chunks = []
    while chunk := response.read1(_READ_CHUNK_BYTES):
        if time.monotonic() > deadline:
            raise TimeoutError("the answer was not complete within the time limit")
        chunks.append(chunk)
    body = b"".join(chunks)
    content_length = response.headers.get("Content-Length")
    if content_length is not None and int(content_length) != len(body):
        raise ConnectionError(f"got {len(body)} of {content_length} bytes")
    return body


def fetch_one(
    url: str | None, timeout: float, schemes: Collection[str] = WEB_SCHEMES
) -> dict:
    """Fetch one URL and return its ``http_status`` and ``body``, or an ``error`` on failure."""
    deadline = time.monotonic() + timeout
    try:
        if urllib.parse.urlsplit(url or "").scheme not in schemes:
            raise ValueError(
                f"the address must start with one of: {', '.join(schemes)}"
            )
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return {
                "http_status": response.status or 200,
                "body": _read_body(response, deadline),
            }
    except urllib.error.HTTPError as error:
        error.close()
        return {"http_status": error.code, "error": str(error)}
    except Exception as error:
        # Return the exception as a result so that one bad URL does not fail the whole task.
        return {"error": f"{type(error).__name__}: {error}"}


def fetch_responses(
    urls_df: DataFrame,
    timeout: float = 30.0,
    max_connections: int = 8,
    schemes: Collection[str] = WEB_SCHEMES,
) -> DataFrame:
    """Fetch each ``(response_id, url)``; add ``fetched_at``, ``http_status``, ``body``, ``error``.

    Failed requests have an ``error`` and a null body. ``max_connections`` limits both concurrent
    requests and buffered bodies per task. URLs come from input data, so local files are accessible
    only if ``schemes`` allows them. Every action repeats the requests, so write the result once.
    """
    fetch = partial(fetch_one, timeout=timeout, schemes=schemes)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(max_connections) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, max_connections):
                    requests = batch.slice(start, max_connections)
                    results = list(pool.map(fetch, requests["url"].to_pylist()))
                    responses = pa.RecordBatch.from_pylist(results, _RESPONSE_SCHEMA)
                    names = requests.schema.names + responses.schema.names
                    yield pa.record_batch(
                        requests.columns + responses.columns, names=names
                    )

    # URL rows are small but slow to process, so size-based input splits give too few tasks.
    num_partitions = urls_df.sparkSession.sparkContext.defaultParallelism
    return (
        urls_df.select(F.col("response_id").cast("bigint"), "url")
        .repartition(num_partitions, "response_id")
        .mapInArrow(
            fetch_partition,
            "response_id bigint, url string, http_status int, body binary, error string",
        )
        .withColumns(
            {"body": F.col("body").cast("string"), "fetched_at": F.current_timestamp()}
        )
    )
