"""Workbook sources: HTTP downloads from the publishers' servers, or a mirror table."""

import heapq
import http.client
import math
import re
import time
import urllib.error
import urllib.parse
import urllib.request
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from dataclasses import dataclass
from functools import partial
from itertools import count, islice
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    lower,
    nanvl,
    pmod,
    regexp_extract,
    rtrim,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from phreatic.frames import spread, materialize_parquet
from phreatic.functions.failures import FAILURE_TYPE, make_failure

_RESPONSE_SCHEMA = f"url string, body binary, failure {FAILURE_TYPE}"
# Retryable client errors: Request Timeout and Too Many Requests.
_TRANSIENT_CLIENT_ERRORS = (408, 429)
# Status codes that signal throttling: Too Many Requests and Service Unavailable.
_OVERLOAD_ERRORS = (429, 503)
_TRANSPORT_ERRORS = (OSError, ValueError, http.client.HTTPException)
_URL_SAFE_CHARS = "%/:=&?~#+!$,;'@()*[]"
# A host's connection limit is split into quotas of at most this size, each assigned to one task.
_CONNECTIONS_PER_QUOTA = 4
# Maximum number of URLs a task buffers while looking for one whose host has a free connection.
_LOOKAHEAD = 65_536

Transport = Callable[[str, float], bytes]


class WorkbookSource(Protocol):
    """Interface for fetching the workbooks for a DataFrame of URLs."""

    def fetch(self, urls: DataFrame, timeout: float, retries: int) -> DataFrame:
        """Return one row per distinct ``url``, including null, with either a ``body`` or a ``failure``.

        A failure has a ``status`` (``unreachable`` or ``timeout``) and a ``reason``.
        """


@dataclass(frozen=True)
class MirrorSource:
    """Serves workbooks from a table of published versions, using the highest ``file_id`` for each URL.

    The table has ``file_id``, ``url``, ``response_seconds`` and ``body`` columns. Responses are
    deterministic, so ``retries`` has no effect.
    """

    published: DataFrame

    def fetch(self, urls: DataFrame, timeout: float, retries: int = 0) -> DataFrame:
        # Select the latest version by ID alone to avoid shuffling the bodies of older versions.
        latest_versions = self.published.groupBy("url").agg(
            F.max("file_id").alias("file_id")
        )
        requested = urls.select("url").distinct().join(latest_versions, "url", "left")
        responses = self.published.join(requested, "file_id", "left_semi").unionByName(
            requested.where(col("file_id").isNull()), allowMissingColumns=True
        )
        failure = (
            when(
                col("url").isNull(),
                make_failure("unreachable", "the catalog gives no URL"),
            )
            .when(
                col("body").isNull(),
                make_failure("unreachable", "nothing is published at the URL"),
            )
            .when(
                nanvl("response_seconds", lit(0.0)) > timeout,
                make_failure("timeout", f"no answer within {timeout:g} seconds"),
            )
        )
        return responses.select(
            "url",
            when(failure.isNull(), col("body")).alias("body"),
            failure.alias("failure"),
        )


def web_transports() -> tuple[Transport, Transport]:
    """Return a direct transport and a fallback that uses the system proxy settings. Both verify TLS."""

    def read(opener: urllib.request.OpenerDirector, url: str, timeout: float) -> bytes:
        with opener.open(
            urllib.request.Request(url, headers={"User-Agent": "phreatic"}),
            timeout=timeout,
        ) as response:
            return response.read()

    direct = urllib.request.build_opener(urllib.request.ProxyHandler({}))
    proxied = urllib.request.build_opener()
    return partial(read, direct), partial(read, proxied)


@dataclass(frozen=True)
class HttpSource:
    """Downloads on the executors, with at most ``connections`` open per task and ``host_connections`` per host.

    The per-host limit is enforced across tasks without coordination: a host's connections are split into
    quotas, and each quota is assigned to one task along with the URLs that hash to it. A speculative task would
    use the same quotas twice, so keep ``spark.speculation`` disabled. Responses are materialized to shared storage,
    so a later executor loss does not repeat any downloads.
    """

    open_transports: Callable[[], tuple[Transport, Transport]] = web_transports
    connections: int = 16
    host_connections: int = 32

    def __post_init__(self) -> None:
        if min(self.connections, self.host_connections) < 1:
            raise ValueError("a task and a host each need at least one connection")

    def fetch(self, urls: DataFrame, timeout: float, retries: int) -> DataFrame:
        schema = StructType.fromDDL(_RESPONSE_SCHEMA)
        arrow_schema = to_arrow_schema(schema)
        open_transports = self.open_transports
        connections = self.connections

        def download_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            downloader = Downloader(*open_transports(), timeout, retries)
            requests = (
                (row.pop("url"), HostQuota(**row))
                for batch in batches
                for row in batch.to_pylist()
            )
            for responses in fetch_concurrently(
                requests, downloader.attempt, connections
            ):
                yield pa.RecordBatch.from_pylist(responses, arrow_schema)

        n_quotas = math.ceil(self.host_connections / _CONNECTIONS_PER_QUOTA)
        quota_id = pmod(xxhash64("url"), lit(n_quotas))
        quota_size = floor((self.host_connections + quota_id) / n_quotas)
        assigned = (
            urls.select("url")
            .distinct()
            .select("url", _url_host(), quota_id, quota_size)
            .toDF("url", *HostQuota._fields)
        )
        # Sort by URL hash to interleave hosts, so a task finds work for all its quotas within the lookahead buffer.
        interleaved = spread(assigned, "host", "number").sortWithinPartitions(
            xxhash64("url")
        )
        return materialize_parquet(interleaved.mapInArrow(download_partition, schema))


def _url_host() -> Column:
    """Extract the lowercase host from ``url``, without user info, port or trailing dot."""
    return rtrim(
        lower(regexp_extract("url", r"//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)", 1)),
        lit("."),
    )


class HostQuota(NamedTuple):
    """A quota of up to ``size`` concurrent connections to ``host``."""

    host: str | None
    number: int
    size: int


class Retry(NamedTuple):
    """A deferred download attempt: call ``resume`` after ``pause`` seconds."""

    pause: float
    resume: Callable[[], "dict | Retry"]


def fetch_concurrently(
    requests: Iterable[tuple[str | None, HostQuota]],
    fetch_url: Callable[[str | None], dict | Retry],
    connections: int,
) -> Iterator[list[dict]]:
    """Yield batches of responses as they complete, limiting concurrency to ``connections`` and each host quota.

    A connection takes the next URL as soon as it is free, so a slow URL does not block the others. A URL waiting
    for a ``Retry`` holds no connection, and moves to the front of its quota's queue when its backoff expires.
    """
    requests = iter(requests)
    pending = defaultdict(deque)
    slots_used = Counter()
    ready = deque()
    running: dict[Future, HostQuota] = {}
    retry_heap = []
    tiebreaker = count()
    n_outstanding = 0

    def schedule_next(quota: HostQuota) -> None:
        if pending[quota] and slots_used[quota] < quota.size:
            slots_used[quota] += 1
            ready.append((pending[quota].popleft(), quota))
        elif not slots_used[quota]:
            del pending[quota], slots_used[quota]

    with ThreadPoolExecutor(connections) as pool:
        while True:
            for url, quota in islice(requests, _LOOKAHEAD - n_outstanding):
                n_outstanding += 1
                pending[quota].append(partial(fetch_url, url))
                schedule_next(quota)
            while retry_heap and retry_heap[0][0] <= time.monotonic():
                *_, resume, quota = heapq.heappop(retry_heap)
                pending[quota].appendleft(resume)
                schedule_next(quota)
            while ready and len(running) < connections:
                attempt, quota = ready.popleft()
                running[pool.submit(attempt)] = quota
            if not running and not retry_heap:
                return
            next_retry_delay = (
                max(retry_heap[0][0] - time.monotonic(), 0) if retry_heap else None
            )
            if not running:
                time.sleep(next_retry_delay)
                continue
            responses = []
            for future in wait(running, next_retry_delay, FIRST_COMPLETED).done:
                quota, result = running.pop(future), future.result()
                slots_used[quota] -= 1
                schedule_next(quota)
                if isinstance(result, Retry):
                    heapq.heappush(
                        retry_heap,
                        (
                            time.monotonic() + result.pause,
                            next(tiebreaker),
                            result.resume,
                            quota,
                        ),
                    )
                else:
                    responses.append(result)
            if responses:
                n_outstanding -= len(responses)
                yield responses


@dataclass(frozen=True)
class Downloader:
    """Downloads URLs for a single Spark task, with retries and a fallback transport.

    Each URL is requested with ``transport``, retried up to ``retries`` times with exponential backoff starting at
    ``backoff`` seconds, then tried once with ``fallback``. One URL's failure does not affect another's attempts.
    """

    transport: Transport
    fallback: Transport
    timeout: float
    retries: int
    backoff: float = 0.05

    def answer(self, url: str | None) -> dict:
        """Download one URL and return its response row. Failures are returned in the row rather than raised."""
        result = self.attempt(url)
        while isinstance(result, Retry):
            time.sleep(result.pause)
            result = result.resume()
        return result

    def attempt(self, url: str | None, retry_count: int = 0) -> dict | Retry:
        """Attempt a download and return the response row, or a ``Retry`` that leaves the backoff to the caller.

        Sleeps here only if the host is overloaded, so that no other URL takes the connection during the backoff.
        """
        if not re.match(r"(?i)https?://[^/?#]+", url or ""):
            return {
                "url": url,
                "failure": ("unreachable", "the catalog gives no HTTP URL"),
            }
        if retry_count > self.retries:
            return self._fall_back(url)
        try:
            return self._read(self.transport, url)
        except _TRANSPORT_ERRORS as error:
            if _is_permanent_error(error):
                return self._fall_back(url)
            delay = self.backoff * 2**retry_count
            if (
                isinstance(error, urllib.error.HTTPError)
                and error.code in _OVERLOAD_ERRORS
            ):
                time.sleep(delay)
                delay = 0
            return Retry(delay, partial(self.attempt, url, retry_count + 1))

    def _fall_back(self, url: str) -> dict:
        try:
            return self._read(self.fallback, url)
        except _TRANSPORT_ERRORS as error:
            status = (
                "timeout"
                if isinstance(getattr(error, "reason", error), TimeoutError)
                else "unreachable"
            )
            return {"url": url, "failure": (status, str(error))}

    def _read(self, transport: Transport, url: str) -> dict:
        return {
            "url": url,
            "body": transport(urllib.parse.quote(url, _URL_SAFE_CHARS), self.timeout),
        }


def _is_permanent_error(error: Exception) -> bool:
    """Return whether the error is non-retryable because the request itself is invalid."""
    if isinstance(error, urllib.error.HTTPError):
        return error.code < 500 and error.code not in _TRANSIENT_CLIENT_ERRORS
    return isinstance(error, ValueError)
