"""The enrichment operator: order, capacity, retries, deadline, set-up and tear-down.

Every service here is an in-process fake defined in this file; none opens a port.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import socket
import tempfile
import threading
import time

import pyarrow as pa
import pytest
import requests
from pyspark.sql import functions as F
from requests.adapters import BaseAdapter

from lakemask.operators import transports as tr
from lakemask.operators.deadlines import Deadlines
from lakemask.operators.enrich import _BODY, _SEND, _URL, Backoff, _call_row, _make_runner, _Settings, enrich


def tok(s: str) -> str:
    return "tok_" + hashlib.sha256(s.encode("utf-8")).hexdigest()


def _rows(spark, n, parts=1, null_every=0):
    data = [(i, None if null_every and i % null_every == 0 else f"doc-{i}-é") for i in range(1, n + 1)]
    return spark.createDataFrame(data, "line_no bigint, body string").repartition(parts) if parts > 1 else \
        spark.createDataFrame(data, "line_no bigint, body string").coalesce(1)


def _jitter(state, request, timeout):
    # Later rows finish first: row i sleeps (50 - i % 50) / 10 ms.
    line_no = request.context["line_no"]
    with state["lock"]:
        state["live"] += 1
        state["peak"] = max(state["peak"], state["live"])
    try:
        time.sleep((50 - line_no % 50) / 10000.0)
        return tok(request.body)
    finally:
        with state["lock"]:
            state["live"] -= 1


def _jitter_setup():
    return {"lock": threading.Lock(), "live": 0, "peak": 0}


def test_order_is_kept_within_each_task_and_rows_are_complete(spark):
    df = _rows(spark, 3000, null_every=17).withColumn("pid", F.spark_partition_id())
    out = enrich(df, F.col("body"), None, tr.FunctionTransport(call=_jitter, setup=_jitter_setup),
                 capacity=20, context=("line_no",), chunk_rows=64)
    rows = out.select("line_no", "body", F.col("call.outcome").alias("o"), F.col("call.response").alias("r"),
                      F.col("call.in_flight").alias("f"), F.spark_partition_id().alias("p")).collect()
    assert [r.line_no for r in rows] == list(range(1, 3001))
    for r in rows:
        if r.body is None:
            assert r.o == "skipped" and r.r is None
        else:
            assert r.o == "ok" and r.r == tok(r.body)
    assert max(r.f for r in rows) <= 20


class _Peak(BaseAdapter):
    """Records peak concurrent requests in a file per task (workers are separate processes)."""

    def __init__(self, out_dir):
        super().__init__()
        self.lock, self.live, self.peak, self.out_dir = threading.Lock(), 0, 0, out_dir

    def send(self, request, **kw):
        with self.lock:
            self.live += 1
            self.peak = max(self.peak, self.live)
        time.sleep(0.003)
        with self.lock:
            self.live -= 1
        fd, path = tempfile.mkstemp(prefix=f"peak-{self.peak:04d}-", dir=self.out_dir)
        os.close(fd)
        r = requests.Response()
        r.status_code, r._content, r.request, r.url = 200, tok(request.body.decode()).encode(), request, request.url
        return r

    def close(self):
        pass


def _peak_factory(out_dir):
    return lambda: _Peak(out_dir)


def test_calls_in_flight_never_exceed_capacity(spark):
    out_dir = tempfile.mkdtemp(prefix="run-peak-")
    df = _rows(spark, 800, parts=2)
    transport = tr.HttpTransport(adapter_factory=_peak_factory(out_dir))
    n = enrich(df, F.col("body"), "http://svc.invalid/t", transport, capacity=7).filter(
        F.col("call.outcome") == "ok").count()
    assert n == 800
    peaks = [int(f.split("-")[1]) for f in os.listdir(out_dir)]
    assert max(peaks) <= 7 and max(peaks) >= 2


def _flaky(state, request, timeout):
    line_no = request.context["line_no"]
    with state["lock"]:
        state["n"][line_no] = state["n"].get(line_no, 0) + 1
        n = state["n"][line_no]
    if n <= line_no % 4:
        raise ConnectionError("refused")
    return tok(request.body)


def _state():
    return {"lock": threading.Lock(), "n": {}}


def test_backoff_schedule_and_virtual_clock(spark):
    df = _rows(spark, 40)
    out = enrich(df, F.col("body"), None, tr.FunctionTransport(call=_flaky, setup=_state),
                 context=("line_no",), virtual_clock=True)
    expected = {0: 0, 1: 1000, 2: 2200, 3: 3640}
    t0 = time.time()
    for r in out.select("line_no", "call.*").collect():
        assert r.attempts == r.line_no % 4 + 1 and r.backoff_ms == expected[r.line_no % 4]
        assert r.outcome == "ok"
    assert time.time() - t0 < 60
    assert [Backoff().delay_ms(n) for n in (1, 2, 3, 4)] == [1000, 1200, 1440, 1728]
    assert Backoff().delay_ms(40) == 300_000


def _never(state, request, timeout):
    from lakemask.operators.transports import current_clock
    current_clock().sleep(timeout * 1000.0)
    raise TimeoutError("no answer")


def test_deadline_spans_all_attempts(spark):
    df = _rows(spark, 5)
    out = enrich(df, F.col("body"), None, tr.FunctionTransport(call=_never), virtual_clock=True,
                 connect_timeout=60).select("call.*").collect()
    for r in out:
        assert r.outcome == "timeout" and r.response is None
        assert r.latency_ms + r.backoff_ms <= 120_000


def test_fail_mode_fails_the_task(spark):
    df = _rows(spark, 5)
    out = enrich(df, F.col("body"), None, tr.FunctionTransport(call=_never), virtual_clock=True,
                 on_error="fail")
    with pytest.raises(Exception, match="timeout"):
        out.collect()


class _StatusAdapter(BaseAdapter):
    def __init__(self):
        super().__init__()
        self.n = {}
        self.lock = threading.Lock()

    def send(self, request, **kw):
        line_no = tr.current_context()["line_no"]
        with self.lock:
            self.n[line_no] = self.n.get(line_no, 0) + 1
            n = self.n[line_no]
        code, text = 200, tok(request.body.decode())
        if line_no % 10 == 3 and n == 1:
            code, text = 429, "slow down"
        if line_no % 10 == 5:
            code, text = 404, "no such route"
        r = requests.Response()
        r.status_code, r._content, r.request, r.url = code, text.encode(), request, request.url
        return r

    def close(self):
        pass


def test_status_policy_and_accept_any_status(spark):
    df = _rows(spark, 30)
    t = tr.post_json(adapter_factory=_StatusAdapter)
    strict = {r.line_no: r for r in enrich(df, F.col("body"), "http://svc.invalid/", t, context=("line_no",),
                                           virtual_clock=True).select("line_no", "call.*").collect()}
    loose = {r.line_no: r for r in enrich(df, F.col("body"), "http://svc.invalid/", t, context=("line_no",),
                                          virtual_clock=True, accept_any_status=True)
             .select("line_no", "call.*").collect()}
    for i in range(1, 31):
        if i % 10 == 3:
            assert (strict[i].outcome, strict[i].attempts, strict[i].backoff_ms) == ("ok", 2, 1000)
            assert (loose[i].status, loose[i].response) == (429, "slow down")
        elif i % 10 == 5:
            assert (strict[i].outcome, strict[i].status, strict[i].response) == ("failed", 404, None)
            assert (loose[i].outcome, loose[i].response) == ("ok", "no such route")
        else:
            assert strict[i].response == tok(f"doc-{i}-é")


class _Gunzip(BaseAdapter):
    def send(self, request, **kw):
        ok = request.headers.get("Content-Encoding") == "gzip"
        text = tok(gzip.decompress(request.body).decode()) if ok else "no"
        r = requests.Response()
        r.status_code, r._content, r.request, r.url = (200 if ok else 400), text.encode(), request, request.url
        return r

    def close(self):
        pass


def test_gzip_body_is_complete_and_labelled(spark):
    big = "é" * 30000 + "\n" + "x" * 10000
    df = spark.createDataFrame([(1, big), (2, "{not json")], "line_no bigint, body string")
    out = enrich(df, F.col("body"), "http://svc.invalid/", tr.post_gzip(adapter_factory=_Gunzip)) \
        .select("line_no", "call.*").orderBy("line_no").collect()
    assert out[0].response == tok(big) and out[1].response == tok("{not json")


def _setup(marker_dir):
    fd, _ = tempfile.mkstemp(prefix="setup-", dir=marker_dir)
    os.close(fd)
    return marker_dir


def _teardown(marker_dir):
    fd, _ = tempfile.mkstemp(prefix="teardown-", dir=marker_dir)
    os.close(fd)


def _boom(state, request, timeout):
    if request.context["line_no"] == 7:
        raise ValueError("fatal")
    return "x"


def test_setup_and_teardown_once_per_task_also_on_failure(spark):
    import functools

    marker = tempfile.mkdtemp(prefix="run-markers-")
    df = _rows(spark, 40, parts=3)
    t = tr.FunctionTransport(call=lambda s, r, t: "x", setup=functools.partial(_setup, marker), teardown=_teardown)
    assert enrich(df, F.col("body"), None, t).count() == 40
    names = os.listdir(marker)
    assert sum(n.startswith("setup-") for n in names) == 3 and sum(n.startswith("teardown-") for n in names) == 3
    marker2 = tempfile.mkdtemp(prefix="run-markers-")
    t2 = tr.FunctionTransport(call=_boom, setup=functools.partial(_setup, marker2), teardown=_teardown)
    with pytest.raises(Exception):
        enrich(_rows(spark, 10), F.col("body"), None, t2, on_error="fail",
               retry=Backoff(max_attempts=1), context=("line_no",)).collect()
    names = os.listdir(marker2)
    assert sum(n.startswith("teardown-") for n in names) >= 1
    assert sum(n.startswith("setup-") for n in names) == sum(n.startswith("teardown-") for n in names)


def test_plan_has_one_python_stage_and_no_shuffle(spark, sf001):
    from lakemask.plans import envelopes

    df = envelopes.mask_documents_with_bucket(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "Exchange" not in plan


def test_late_answer_is_a_timeout_on_the_real_clock(spark):
    def slow(resource, request, timeout):
        time.sleep(0.4)
        return "late"

    df = spark.createDataFrame([("a",)], "body string")
    row = enrich(df, F.col("body"), None, tr.FunctionTransport(call=slow), deadline=0.1).select("call.*").first()
    assert (row.outcome, row.response, row.attempts) == ("timeout", None, 1)


def test_redirect_fails_the_row_without_a_second_request(spark):
    class Redirects(BaseAdapter):
        def send(self, request, **kw):
            assert request.url == "http://svc.invalid/", "the redirect was followed"
            r = requests.Response()
            r.status_code, r.headers, r.request, r.url = 302, {"Location": "http://other.invalid/"}, request, request.url
            r._content = b"moved"
            return r

        def close(self):
            pass

    df = spark.createDataFrame([("a",)], "body string")
    row = enrich(df, F.col("body"), "http://svc.invalid/", tr.post_json(adapter_factory=Redirects)).select("call.*").first()
    assert (row.outcome, row.status, row.attempts, row.response) == ("failed", 302, 1, None)


@pytest.mark.parametrize("answer, ends", [
    (b"HTTP/1.1 200 OK\r\nContent-Length: 1000\r\n\r\n" + b"x" * 1000, "timeout"),
    (b"HTTP/1.1 200 OK\r\nX-Drip: " + b"x" * 1000, "timeout"),
    (b"HTTP/1.1 200 OK\r\nContent-Length: 2\r\n\r\nok", "ok"),
    (b"HTTP/1.1 200 OK\r\n\r\n" + b"x" * 1000, "timeout")])
def test_a_dripping_answer_ends_at_the_deadline(monkeypatch, answer, ends):
    """The service is a thread at the other end of a socket pair; it sends a byte every 5 ms."""
    def connect(connection):
        ours, theirs = socket.socketpair()

        def serve():
            theirs.recv(65536)
            try:
                for byte in answer:
                    theirs.sendall(bytes([byte]))
                    time.sleep(0.005)
            except OSError:
                pass
            theirs.close()

        threading.Thread(target=serve, daemon=True).start()
        return ours

    monkeypatch.setattr("urllib3.connection.HTTPConnection._new_conn", connect)
    settings = _Settings(transport=None, method="POST", capacity=1, connect_timeout_s=5, deadline_s=0.8, retry=Backoff(),
                         accept_any_status=False, on_error="quarantine", virtual_clock=False, context_cols=(), out_names=(), chunk_rows=1)
    client = tr.post_json().open()
    started = time.monotonic()
    row = _call_row(settings, client, tr.Request("http://svc.invalid/", "{}"), started * 1000, 1)
    took = time.monotonic() - started
    client.close()
    assert row["outcome"] == ends and took < 1.1 and (ends == "ok" or took >= 0.79 and row["response"] is None)


def test_many_slow_calls_run_side_by_side_also_while_no_further_rows_come():
    """Forty calls of 0.2 s each would take 8 s one by one."""
    def slow(resource, request, timeout):
        time.sleep(0.2)
        return "x"

    settings = _Settings(transport=tr.FunctionTransport(call=slow), method="POST", capacity=50, connect_timeout_s=5,
                         deadline_s=10, retry=Backoff(), accept_any_status=False, on_error="quarantine", virtual_clock=False,
                         context_cols=(), out_names=(), chunk_rows=10)
    batch = pa.RecordBatch.from_pydict({_BODY: ["a"] * 40, _URL: [""] * 40, _SEND: [True] * 40})
    pause = []

    def batches():
        yield batch
        time.sleep(0.5)
        pause.append(time.monotonic())

    assert sum(b.num_rows for b in _make_runner(settings)(batches())) == 40
    assert time.monotonic() - pause[0] < 1


def test_instant_answers_are_served_by_few_threads():
    names = set()

    def instant(resource, request, timeout):
        names.add(threading.get_ident())
        return "x"

    settings = _Settings(transport=tr.FunctionTransport(call=instant), method="POST", capacity=100, connect_timeout_s=5,
                         deadline_s=10, retry=Backoff(), accept_any_status=False, on_error="quarantine", virtual_clock=False,
                         context_cols=(), out_names=(), chunk_rows=1000)
    batch = pa.RecordBatch.from_pydict({_BODY: ["a"] * 5000, _URL: [""] * 5000, _SEND: [True] * 5000})
    assert sum(b.num_rows for b in _make_runner(settings)(iter([batch]))) == 5000
    assert len(names) <= 50


def test_calls_that_are_over_leave_no_deadline_behind():
    watch = Deadlines()
    for _ in range(1000):
        with watch.until(60):
            assert len(watch._calls) == 1
    assert not watch._calls
    watch.close()


def test_requests_prepared_once_keep_their_own_url_body_and_cookies():
    class Echo(BaseAdapter):
        def send(self, request, **kw):
            r = requests.Response()
            r.status_code, r.request, r.url = 200, request, request.url
            body = (request.body or b"").decode()
            r._content = "|".join([request.url, body, request.headers.get("Content-Length", "-"),
                                   request.headers.get("Content-Type", "-"), request.headers.get("Cookie", "-")]).encode()
            return r

        def close(self):
            pass

    client = tr.post_json(adapter_factory=Echo).open()
    common = client._prepared("http://a.invalid/x", b"1")[0]
    assert client._last is not None and common.body == b"1"
    sent = [client.send(tr.Request(url, body), 5).text for url, body in
            (("http://a.invalid/x", "é"), ("http://a.invalid/y z", "abc"), ("http://b.invalid/", "12"), ("http://b.invalid/", None))]
    assert sent == ["http://a.invalid/x|é|2|application/json|-", "http://a.invalid/y%20z|abc|3|application/json|-",
                    "http://b.invalid/|12|2|application/json|-", "http://b.invalid/||0|-|-"]
    client.session.cookies.set("node", "7")
    assert client.send(tr.Request("http://b.invalid/", "1"), 5).text.endswith("|node=7")
    client.session.cookies.clear()
    assert client.send(tr.Request("http://b.invalid/", "1"), 5).text.endswith("|-")
    client.close()
