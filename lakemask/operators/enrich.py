"""Remote enrichment: call a service for every row, in order, with bounded rows in flight.

``enrich`` runs one ``mapInArrow`` stage.  Inside each task a thread pool of up to
``capacity`` workers serves a FIFO of at most ``capacity`` rows; a row holds its slot
from the moment it is admitted until it leaves the FIFO, including while it waits to
retry, and rows leave in the order they came in even when later calls finish first.
The FIFO spans Arrow batches, so a slow row never forces a half-empty batch.

Each call is retried on transport errors, on "no result", and on 429 and 5xx answers,
with exponential backoff, until it succeeds, fails with a non-retryable status, or its
deadline (twice the connect timeout by default, counted from admission) expires.  The
clock is injectable, so tests replace real waiting by a per-row virtual clock.

The operator never shuffles, keeps the input's partitioning and adds one column,
``call``.  Everything before it (scan, validation, projection) runs inside whole-stage
code generation; filters and projections do not cross ``mapInArrow``, so apply them
first.  A frame produced by ``enrich`` calls the service again for every action and on
task retry: persist (or write) it once before splitting it into several outputs.
"""

from __future__ import annotations

import math
import threading
import time
from collections import deque
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from queue import SimpleQueue
from typing import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemask.operators import transports as tr

OK, SKIPPED, FAILED, TIMEOUT = "ok", "skipped", "failed", "timeout"

CALL_TYPE = T.StructType([
    T.StructField("response", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("backoff_ms", T.LongType()),
    T.StructField("queue_ms", T.LongType()),
    T.StructField("latency_ms", T.LongType()),
    T.StructField("attempt_latencies_ms", T.ArrayType(T.LongType())),
    T.StructField("in_flight", T.IntegerType()),
])

_BODY, _URL, _SEND = "__enrich_body", "__enrich_url", "__enrich_send"


@dataclass(frozen=True)
class Backoff:
    """Delay before retry n is ``min(round(initial_ms * multiplier ** (n - 1)), cap_ms)``."""
    initial_ms: int = 1000
    multiplier: float = 1.2
    cap_ms: int = 300_000
    max_attempts: int | None = None

    def delay_ms(self, retry: int) -> int:
        return int(min(math.floor(self.initial_ms * self.multiplier ** (retry - 1) + 0.5), self.cap_ms))


class RealClock:
    """Monotonic wall clock in milliseconds."""

    def now(self) -> float:
        return time.monotonic() * 1000.0

    def sleep(self, ms: float) -> None:
        if ms > 0:
            time.sleep(ms / 1000.0)


class VirtualClock:
    """A per-row clock that advances only when slept on; no real waiting."""

    def __init__(self) -> None:
        self.t = 0.0

    def now(self) -> float:
        return self.t

    def sleep(self, ms: float) -> None:
        if ms > 0:
            self.t += ms


class CallFailed(RuntimeError):
    pass


@dataclass(frozen=True)
class _Settings:
    transport: tr.Transport
    method: str
    capacity: int
    connect_timeout_s: float
    deadline_s: float
    retry: Backoff
    accept_any_status: bool
    on_error: str
    virtual_clock: bool
    context_cols: tuple
    out_names: tuple
    chunk_rows: int


def _retryable_status(status: int | None) -> bool:
    return status is not None and (status == 429 or 500 <= status <= 599)


def _call_row(s: _Settings, client: tr.Client, req: tr.Request, admitted_at: float,
              in_flight: int) -> dict:
    clock = VirtualClock() if s.virtual_clock else RealClock()
    queue_ms = int(max(0.0, time.monotonic() * 1000.0 - admitted_at))
    start = clock.now()
    deadline = start + s.deadline_s * 1000.0
    tr._set_call_context(clock, req.context, deadline)
    attempts, backoff, latencies = 0, 0, []
    status, error, text, outcome = None, None, None, None
    while True:
        remaining_ms = deadline - clock.now()
        if remaining_ms <= 0:
            outcome, text = TIMEOUT, None
            error = error or "deadline exceeded"
            break
        attempts += 1
        t0 = clock.now()
        retry = False
        try:
            resp = client.send(req, min(s.connect_timeout_s, remaining_ms / 1000.0))
            status, text, error = resp.status, resp.text, None
            if text is None:
                retry, error = True, "no result"
            elif s.accept_any_status or (status is not None and 200 <= status <= 299):
                outcome = OK
            elif _retryable_status(status):
                retry, error = True, f"http {status}"
            else:
                outcome, error = FAILED, f"http {status}"
        except Exception as exc:  # any transport error is retried
            status, text, retry = None, None, True
            error = f"{type(exc).__name__}: {exc}"
        latencies.append(int(round(clock.now() - t0)))
        if clock.now() > deadline:  # an answer that comes too late is no answer
            outcome, error = TIMEOUT, error or "deadline exceeded"
            break
        if not retry:
            break
        if s.retry.max_attempts is not None and attempts >= s.retry.max_attempts:
            outcome = FAILED
            break
        delay = s.retry.delay_ms(attempts)
        if clock.now() + delay >= deadline:
            clock.sleep(deadline - clock.now())
            outcome = TIMEOUT
            break
        clock.sleep(delay)
        backoff += delay
    if outcome != OK:
        text = None
    tr._set_call_context(None, {})
    return {
        "response": text, "status": status, "outcome": outcome, "error": error,
        "attempts": attempts, "backoff_ms": backoff, "queue_ms": queue_ms,
        "latency_ms": int(sum(latencies)), "attempt_latencies_ms": latencies,
        "in_flight": in_flight,
    }


def _skipped() -> dict:
    return {"response": None, "status": None, "outcome": SKIPPED, "error": None, "attempts": 0,
            "backoff_ms": 0, "queue_ms": 0, "latency_ms": 0, "attempt_latencies_ms": [],
            "in_flight": 0}


_CALL_ARROW = pa.struct([
    ("response", pa.string()), ("status", pa.int32()), ("outcome", pa.string()),
    ("error", pa.string()), ("attempts", pa.int32()), ("backoff_ms", pa.int64()),
    ("queue_ms", pa.int64()), ("latency_ms", pa.int64()),
    ("attempt_latencies_ms", pa.list_(pa.int64())), ("in_flight", pa.int32()),
])


class _Chunk:
    __slots__ = ("batch", "results", "pending", "sealed")

    def __init__(self, batch: pa.RecordBatch):
        self.batch = batch
        self.results: list = [None] * batch.num_rows
        self.pending = 0
        self.sealed = False


class _Call:
    """One row's call: what to send, and, once it is over, how it went."""
    __slots__ = ("request", "admitted_at", "in_flight", "result", "error", "over")

    def __init__(self, request: tr.Request, admitted_at: float, in_flight: int):
        self.request, self.admitted_at, self.in_flight = request, admitted_at, in_flight
        self.result = self.error = None
        self.over = False


def _make_runner(s: _Settings):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = s.transport.open()
        pool = ThreadPoolExecutor(max_workers=s.capacity, thread_name_prefix="enrich")
        fifo: deque = deque()
        chunks: deque = deque()
        waiting: SimpleQueue = SimpleQueue()  # calls that no thread has taken yet
        threads = 0
        busy = [0]
        lock = threading.Lock()
        awaited: list = [None]  # the call whose end is waited for; only that one wakes this thread
        ended = threading.Event()
        failed = False

        def serve() -> None:
            while (call := waiting.get()) is not None:
                if failed:
                    continue
                try:
                    call.result = _call_row(s, client, call.request, call.admitted_at, call.in_flight)
                except BaseException as exc:
                    call.error = exc
                with lock:
                    busy[0] -= 1
                call.over = True
                if awaited[0] is call:
                    ended.set()

        def add_threads(wait: Callable[[], object]) -> None:
            """Wait a moment; if calls still lack a thread and this process was mostly idle, start more threads.

            Few threads serve a service that answers at once, so that they do not get in each other's way.
            """
            nonlocal threads
            began, used = time.monotonic(), time.process_time()
            wait()
            if not waiting.empty() and time.process_time() - used < (time.monotonic() - began) / 4:
                more = min(threads, s.capacity - threads)
                for _ in range(more):
                    pool.submit(serve)
                threads += more

        def result(call: _Call) -> dict:
            awaited[0] = call
            while not call.over:
                ended.clear()
                if call.over:
                    break
                if threads < s.capacity:
                    add_threads(lambda: ended.wait(0.002))
                else:
                    ended.wait()
            if call.error is not None:
                raise call.error
            return call.result

        def finish(entry) -> None:
            chunk, idx, call = entry
            res = result(call)
            if s.on_error == "fail" and res["outcome"] in (FAILED, TIMEOUT):
                raise CallFailed(f"call {res['outcome']} after {res['attempts']} attempts: {res['error']}")
            chunk.results[idx] = res
            chunk.pending -= 1

        def emit() -> Iterator[pa.RecordBatch]:
            while chunks and chunks[0].sealed and chunks[0].pending == 0:
                c = chunks.popleft()
                arrays = [c.batch.column(n) for n in s.out_names]
                arrays.append(pa.array(c.results, type=_CALL_ARROW))
                yield pa.RecordBatch.from_arrays(arrays, names=list(s.out_names) + ["call"])

        def submit(req: tr.Request) -> _Call:
            nonlocal threads
            if not threads:
                threads = 1
                pool.submit(serve)
            with lock:
                busy[0] += 1
                now_busy = busy[0]
            call = _Call(req, time.monotonic() * 1000.0, now_busy)
            waiting.put(call)
            return call

        try:
            for batch in batches:
                for off in range(0, batch.num_rows, s.chunk_rows):
                    part = batch.slice(off, s.chunk_rows)
                    chunk = _Chunk(part)
                    chunks.append(chunk)
                    bodies = part.column(_BODY).to_pylist()
                    urls = part.column(_URL).to_pylist()
                    sends = part.column(_SEND).to_pylist()
                    ctx_cols = {c: part.column(c).to_pylist() for c in s.context_cols}
                    for i in range(part.num_rows):
                        if not sends[i]:
                            chunk.results[i] = _skipped()
                            continue
                        while fifo and (len(fifo) >= s.capacity or fifo[0][2].over):
                            finish(fifo.popleft())
                        ctx = {c: v[i] for c, v in ctx_cols.items()}
                        req = tr.Request(url=urls[i], body=bodies[i], method=s.method, context=ctx)
                        fifo.append((chunk, i, submit(req)))
                        chunk.pending += 1
                    chunk.sealed = True
                    yield from emit()
                while threads < s.capacity and not waiting.empty():  # the next rows may be long in coming
                    add_threads(lambda: time.sleep(0.002))
            while fifo:
                finish(fifo.popleft())
            yield from emit()
        except BaseException:
            failed = True
            raise
        finally:
            for _ in range(threads):
                waiting.put(None)
            pool.shutdown(wait=not failed, cancel_futures=failed)
            client.close()

    return run


def enrich(
    df: DataFrame,
    body: Column | None,
    url: str | Column | None,
    transport: tr.Transport,
    *,
    method: str | None = None,
    capacity: int = 100,
    connect_timeout: float = 60,
    deadline: float | None = None,
    retry: Backoff = Backoff(),
    accept_any_status: bool = False,
    on_error: str = "quarantine",
    send: Column | None = None,
    context: tuple[str, ...] = (),
    virtual_clock: bool = False,
    chunk_rows: int = 1000,
) -> DataFrame:
    """Call the service for every row and add a ``call`` struct column.

    ``body`` is the request text (null rows are passed through with outcome ``skipped``
    and make no call); ``url`` is a constant or a column.  ``send`` overrides which rows
    make a call (default: body not null, or url not null when there is no body).
    ``on_error="fail"`` fails the task on the first failed or timed-out row;
    ``"quarantine"`` keeps the row with its outcome for a dead-letter
    table.  ``context`` names columns handed to the transport's per-call context.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    if on_error not in ("fail", "quarantine"):
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    deadline_s = 2 * connect_timeout if deadline is None else deadline
    method = method or getattr(transport, "method", "POST")
    url_col = url if isinstance(url, Column) else F.lit(url)
    body_col = body if body is not None else F.lit(None).cast("string")
    if send is None:
        send = body_col.isNotNull() if body is not None else url_col.isNotNull()
    out_names = tuple(c for c in df.columns)
    staged = df.select(*[F.col(f"`{c}`") for c in df.columns],
                       body_col.cast("string").alias(_BODY), url_col.cast("string").alias(_URL),
                       F.coalesce(send, F.lit(False)).alias(_SEND))
    settings = _Settings(
        transport=transport, method=method, capacity=int(capacity),
        connect_timeout_s=float(connect_timeout), deadline_s=float(deadline_s), retry=retry,
        accept_any_status=accept_any_status, on_error=on_error, virtual_clock=virtual_clock,
        context_cols=tuple(context), out_names=out_names, chunk_rows=max(1, int(chunk_rows)),
    )
    out_schema = T.StructType(list(df.schema.fields) + [T.StructField("call", CALL_TYPE)])
    from lakemask.session import ship_package
    ship_package(df.sparkSession)
    return staged.mapInArrow(_make_runner(settings), out_schema)
