"""Weather API requests, with live and recorded response sources."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import date
from http.client import HTTPException
from itertools import chain
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, isnotnull, lit, when
from pyspark.sql.types import StructType

from skyledger.functions.text import format_template, shortest_decimal
from skyledger.functions.times import is_on_day
from skyledger.operators.keyed import get_last_per_key
from skyledger.schemas import CURRENT, FORECAST
from skyledger.sources.documents import union_current_and_forecasts

_MAX_BUFFERED_RESPONSES = 256


@dataclass(frozen=True)
class Service:
    """Connection and request settings for the weather API."""

    base_url: str = "https://weather.example/data/2.5"
    api_key: str | None = field(default=None, repr=False)
    units: str = "metric"
    lang: str = "en"
    timeout_seconds: float = 30


# Takes requests and returns them with `http_status` (null if there was no response) and `body`.
ResponseSource = Callable[[DataFrame, Service], DataFrame]


def build_requests(
    locations: DataFrame, config: Service, include_forecast: bool = True
) -> DataFrame:
    """Build one request row per location and kind, with its `url` and `file_name`. No column contains the API key."""
    kinds = [CURRENT, FORECAST] if include_forecast else [CURRENT]
    url = format_template(
        "{}/{}?lat={}&lon={}&{}",
        lit(config.base_url.rstrip("/")),
        when(col("kind") == CURRENT, "weather").otherwise("forecast"),
        shortest_decimal(col("lat")),
        shortest_decimal(col("lon")),
        lit(urlencode({"units": config.units, "lang": config.lang})),
    )
    requests = locations.withColumn("kind", explode(lit(kinds)))
    return requests.withColumns(
        {
            "url": url,
            "file_name": format_template("{}_{}.json", col("name"), col("kind")),
        }
    )


def http_get(url: str, timeout_seconds: float) -> tuple[int, bytes]:
    """Send a GET request and return the status code and response body."""
    try:
        with urlopen(url, timeout=timeout_seconds) as response:
            return response.status, response.read()
    except HTTPError as error:
        with error:
            return error.code, error.read()


@dataclass(frozen=True)
class HttpAnswers:
    """Call the API from the executors, with at most `connections` concurrent requests.

    A retried task repeats its requests, so materialize the result once and work from that copy.
    """

    connections: int = 64
    transport: Callable[[str, float], tuple[int, bytes]] = http_get

    def __call__(self, requests: DataFrame, config: Service) -> DataFrame:
        transport = self.transport
        api_key = quote(config.api_key, safe="")
        timeout = config.timeout_seconds

        def fetch(url: str) -> tuple[int | None, str | None]:
            # Discard exceptions and error response bodies, since either could leak the API key.
            try:
                status, content = transport(f"{url}&appid={api_key}", timeout)
            except (OSError, HTTPException, ValueError):
                return None, None
            try:
                return status, content.decode() if status == 200 else None
            except UnicodeDecodeError:
                return status, None

        def fetch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                pa.table(batch).to_batches(max_chunksize=_MAX_BUFFERED_RESPONSES)
                for batch in batches
            )
            for batch in chain.from_iterable(chunks):
                responses = [fetch(url) for url in batch["url"].to_pylist()]
                statuses = pa.array([status for status, _ in responses], pa.int32())
                bodies = pa.array([body for _, body in responses], pa.string())
                yield batch.append_column("http_status", statuses).append_column(
                    "body", bodies
                )

        schema = StructType(
            [*requests.schema, *StructType.fromDDL("http_status INT, body STRING")]
        )
        return requests.repartition(self.connections, "location_id", "kind").mapInArrow(
            fetch_batches, schema
        )


@dataclass(frozen=True)
class RecordedResponses:
    """Replay the latest response recorded for each location and kind on a UTC day.

    Only some locations have recorded forecasts, so forecast requests for the others are dropped.
    """

    current: DataFrame
    forecasts: DataFrame
    day: date

    def __call__(self, requests: DataFrame, config: Service) -> DataFrame:
        join_key = ["location_id", "kind"]
        recorded_df = union_current_and_forecasts(self.current, self.forecasts).filter(
            is_on_day("fetched_at", self.day)
        )
        latest_df = get_last_per_key(
            recorded_df.select(*join_key, "doc_id", "http_status", "body"),
            join_key,
            ["doc_id"],
        )
        responses = requests.join(latest_df, join_key, "left")
        return responses.filter((col("kind") == CURRENT) | isnotnull("doc_id")).drop(
            "doc_id"
        )
