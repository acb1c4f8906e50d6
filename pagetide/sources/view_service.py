"""Live and replay clients for the page view service, which run on the executors.

Both take requests with a ``url`` and a count of previous ``attempts``, and return one response row per new attempt.
"""

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.dates import timestamp_literal
from pagetide.functions.urls import url_path
from pagetide.operators.tuning import disable_broadcast
from pagetide.operators.worklists import MAX_ATTEMPTS
from pagetide.schemas import SLICE_KEYS
from pagetide.session import pickle_module_by_value

pickle_module_by_value(__name__)

REQUEST_KEY = [*SLICE_KEYS, "interval_end", "channel"]
REQUESTS_PER_BATCH = 500
# HTTP statuses retried in addition to network timeouts: request timeout, too many requests and all server errors.
TRANSIENT_STATUSES = (408, 429, *range(500, 600))

# Takes a URL and returns the HTTP status and body. Raises OSError if there is no response.
Transport = Callable[[str], tuple[int, str]]


def _to_responses(attempts_df: DataFrame) -> DataFrame:
    response_id = F.xxhash64(*REQUEST_KEY, "fetched_at", "attempt").alias("response_id")
    return attempts_df.select(
        response_id, *REQUEST_KEY, "fetched_at", "http_status", "body"
    )


def http_get(url: str, timeout_seconds: float = 30.0) -> tuple[int, str]:
    request = urllib.request.Request(
        url, headers={"User-Agent": "pagetide", "Accept": "application/json"}
    )
    try:
        with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode(errors="replace")


@dataclass(frozen=True)
class ViewService:
    """Live HTTP client, limited to ``connections`` concurrent requests across the cluster, one per task."""

    transport: Transport = http_get
    connections: int = 8
    first_pause_seconds: float = 1.0

    def ask(
        self, url: str, max_attempts: int = MAX_ATTEMPTS
    ) -> Iterator[tuple[int, datetime, int | None, str | None]]:
        """Yield (attempt, timestamp, status, body) per attempt, retrying transient errors with exponential backoff."""
        for attempt in range(max_attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            try:
                status, body = self.transport(url)
            except (OSError, http.client.HTTPException):
                status, body = None, None
            yield attempt, datetime.now(UTC).replace(tzinfo=None), status, body
            if status is not None and status not in TRANSIENT_STATUSES:
                return

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Fetch the responses lazily. Every action on the result resends the requests, so materialize it first."""

        def fetch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                requests = zip(
                    batch["url"].to_pylist(),
                    MAX_ATTEMPTS - batch["attempts"].to_numpy(),
                )
                for chunk in batched(enumerate(requests), REQUESTS_PER_BATCH):
                    results = [
                        (index, *outcome)
                        for index, request in chunk
                        for outcome in self.ask(*request)
                    ]
                    row_indices, attempts, timestamps, statuses, bodies = zip(*results)
                    yield (
                        batch.take(pa.array(row_indices))
                        .append_column("attempt", pa.array(attempts, pa.int32()))
                        .append_column(
                            "fetched_at", pa.array(timestamps, pa.timestamp("us"))
                        )
                        .append_column("http_status", pa.array(statuses, pa.int32()))
                        .append_column("body", pa.array(bodies, pa.string()))
                    )

        requests_df = requests_df.select(*REQUEST_KEY, "url", "attempts").repartition(
            self.connections, "url"
        )
        schema = f"{requests_df.schema.toDDL()}, attempt int, fetched_at timestamp_ntz, http_status int, body string"
        return _to_responses(requests_df.mapInArrow(fetch_batches, schema))


@dataclass(frozen=True)
class RecordedService:
    """Replays ``answers`` (answer_id, url_path, http_status, body) to dry-run a backfill or rebuild from a recording.

    A request's n-th attempt gets the n-th response recorded for its URL path, or no row if there is none.
    """

    answers: DataFrame

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        requests_df = disable_broadcast(
            requests_df.select(
                *REQUEST_KEY, "attempts", url_path("url").alias("url_path")
            )
        )
        window = Window.partitionBy("url_path").orderBy("answer_id")
        responses_df = self.answers.join(requests_df, "url_path", "left_semi")
        responses_df = responses_df.withColumn(
            "attempt", F.row_number().over(window)
        ).filter(F.col("attempt") <= MAX_ATTEMPTS)
        # Within a run, attempts stop after the first non-retryable response.
        final_attempt = F.when(
            ~F.col("http_status").isin(*TRANSIENT_STATUSES), F.col("attempt")
        )
        last_final = F.max(final_attempt).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        joined_df = requests_df.join(
            responses_df.withColumn("last_final", F.coalesce(last_final, F.lit(0))),
            "url_path",
        )
        new_attempts_df = joined_df.filter(
            "attempt > attempts AND last_final <= attempts"
        )
        fetched_at = F.timestamp_add(
            "microsecond", "attempt", timestamp_literal(datetime.now(UTC))
        )
        return _to_responses(new_attempts_df.withColumn("fetched_at", fetched_at))
