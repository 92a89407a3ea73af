"""Fetch recent hourly readings for every city from the air-quality provider.

Spark builds the requests, distributes them across executors and parses the responses. Python only
handles network I/O, through a pluggable transport.
"""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    from_json,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sensorlake import schemas
from sensorlake.config import FETCH_WINDOW_DAYS, POLLUTANTS
from sensorlake.functions.clock import time_literal, utc_now
from sensorlake.functions.json_text import JSON_OPTIONS
from sensorlake.operators import answers
from sensorlake.sources.storage import materialize

_REQUESTS_PER_BATCH = 256
_OUTCOME_SCHEMA = pa.schema(
    {
        "city_slug": pa.string(),
        "fetched_at_utc": pa.timestamp("us"),
        "http_status": pa.int32(),
        "answer": pa.string(),
        "failure": pa.string(),
    }
)


class Response(NamedTuple):
    status: int
    body: str


# Takes a request (``url`` and the city's columns) and a timeout in seconds. Raises if no response
# is received.
Transport = Callable[[Mapping[str, Any], float], Response]


def http_get(request: Mapping[str, Any], timeout: float) -> Response:
    """Send one GET request (the default transport). HTTP errors are returned, not raised."""
    try:
        response = urlopen(request["url"], timeout=timeout)
    except HTTPError as error:
        response = error
    with response:
        return Response(response.status, response.read().decode(errors="replace"))


@dataclass(frozen=True)
class Provider:
    """API connection settings. Up to ``tasks * connections_per_task`` requests run concurrently."""

    endpoint: str
    timeout_seconds: float = 30.0
    tasks: int | None = None
    connections_per_task: int = 8
    transport: Transport = http_get


def build_request_url(
    endpoint: str, pollutants: Mapping[str, str] = POLLUTANTS
) -> Column:
    """Build the URL that requests recent days for a row's coordinates, in UTC with no forecast."""
    # Query parameters of the provider's API.
    params = {
        "hourly": ",".join(pollutants.values()),
        "past_days": FETCH_WINDOW_DAYS,
        "forecast_days": 0,
        "timezone": "UTC",
    }
    base_url = (
        f"{endpoint}{'&' if '?' in endpoint else '?'}{urlencode(params, safe=',')}"
    )
    coordinates = format_string(
        "&latitude=%.6f&longitude=%.6f", "latitude", "longitude"
    )
    return concat(lit(base_url), coordinates)


def fetch_cities(
    cities: DataFrame,
    provider: Provider,
    run_started_at: datetime,
    pollutants: Mapping[str, str] = POLLUTANTS,
) -> DataFrame:
    """Eagerly send one request per city and return a row per attempt, with its payload or error.

    ``answer`` is the raw response body, even on failure, and ``payload`` holds its known fields.
    Responses are materialized, so reusing the result never calls the provider again.
    """
    num_tasks = provider.tasks or cities.sparkSession.sparkContext.defaultParallelism
    requests_df = cities.withColumn(
        "url", build_request_url(provider.endpoint, pollutants)
    )
    outcomes_df = requests_df.repartition(num_tasks, "city_slug").mapInArrow(
        partial(_send_requests, provider),
        from_arrow_schema(_OUTCOME_SCHEMA, prefer_timestamp_ntz=True),
    )
    validated_df = answers.validate_responses(materialize(outcomes_df))
    status = col("http_status")
    outcome = col("outcome")
    error = (
        when(col("failure").isNotNull(), col("failure"))
        .when(~status.between(200, 299), format_string("HTTP %d: %s", status, "answer"))
        .when(outcome != answers.OK, concat_ws(": ", outcome, "failure_text"))
    )
    payload = from_json("answer", schemas.payload(pollutants), JSON_OPTIONS)
    run_ts = time_literal(run_started_at)
    return validated_df.select(
        xxhash64(run_ts, "city_slug").alias("attempt_id"),
        run_ts.alias("run_started_at"),
        "city_slug",
        "fetched_at_utc",
        "http_status",
        error.alias("error_text"),
        when(error.isNull(), payload).alias("payload"),
        "answer",
    )


def _send_request(provider: Provider, request: Mapping[str, Any]) -> dict[str, Any]:
    try:
        response = provider.transport(request, provider.timeout_seconds)
        outcome = {"http_status": response.status, "answer": response.body}
    except Exception as error:
        # Record any error instead of raising, so one city cannot fail the whole task.
        outcome = {"failure": f"{type(error).__name__}: {error}"}
    return {"city_slug": request["city_slug"], "fetched_at_utc": utc_now(), **outcome}


def _send_requests(
    provider: Provider, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with ThreadPoolExecutor(provider.connections_per_task) as pool:
        for batch in batches:
            for offset in range(0, batch.num_rows, _REQUESTS_PER_BATCH):
                requests = batch.slice(offset, _REQUESTS_PER_BATCH).to_pylist()
                outcomes = pool.map(partial(_send_request, provider), requests)
                yield pa.RecordBatch.from_pylist(list(outcomes), _OUTCOME_SCHEMA)
