"""Distributed HTTP requests on Spark executors."""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Pickle this module by value so it runs on executors that do not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a URL and returns the HTTP status code and response body.
Transport = Callable[[str], tuple[int, str]]

TIMEOUT_SECONDS = 60
RETRY_PAUSES_SECONDS = (1, 5, 25)

# Responses can be large, so each task yields them in small batches.
_RESPONSES_PER_BATCH = 32
_RESPONSE_COLUMNS = {
    "http_status": (IntegerType(), pa.int32()),
    "file_text": (StringType(), pa.string()),
    "transport_error": (StringType(), pa.string()),
    "retrieved_at": (TimestampNTZType(), pa.timestamp("us")),
}


def http_get(url: str) -> tuple[int, str]:
    """Send a GET request, retrying with backoff on transport errors, HTTP 429 and HTTP 5xx."""
    for retry_delay in (*RETRY_PAUSES_SECONDS, None):
        try:
            with urlopen(url, timeout=TIMEOUT_SECONDS) as response:
                return response.status or 200, response.read().decode()
        except HTTPError as error:
            if retry_delay is None or (error.code < 500 and error.code != 429):
                return error.code, error.read().decode(errors="replace")
        except (OSError, HTTPException):
            if retry_delay is None:
                raise
        time.sleep(retry_delay)


def download(
    requests: DataFrame, max_connections: int, transport: Transport
) -> DataFrame:
    """Fetch each row's source_url and add the response or transport_error, and a UTC timestamp."""

    def fetch(url: str) -> tuple:
        try:
            result = (*transport(url), None)
        except (OSError, HTTPException, UnicodeDecodeError) as error:
            result = (None, None, repr(error))
        return (*result, datetime.now(UTC).replace(tzinfo=None))

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                chunk = batch.slice(start, _RESPONSES_PER_BATCH)
                results = map(fetch, chunk["source_url"].to_pylist())
                for (name, (_, arrow_type)), values in zip(
                    _RESPONSE_COLUMNS.items(), zip(*results)
                ):
                    chunk = chunk.append_column(name, pa.array(values, arrow_type))
                yield chunk

    fields = (
        StructField(name, spark_type)
        for name, (spark_type, _) in _RESPONSE_COLUMNS.items()
    )
    schema = StructType([*requests.schema, *fields])
    return requests.repartition(max_connections, "source_url").mapInArrow(
        fetch_batches, schema
    )
