"""Transports: how one request reaches the service.

A transport is opened once per task (``open``), sends requests from many threads
(``Client.send``) and is closed once per task, also when the task fails.  Three kinds:

* ``HttpTransport``: HTTP over a pooled ``requests`` session: POST with the document
  gzip-compressed (``encoding="gzip"``, with ``Content-Encoding: gzip``), POST as
  ``application/json``, or GET of a URL built from row values.
* ``FunctionTransport``: a user's own lookup with set-up and tear-down per task.
* ``LocalTokenizer``: a deterministic in-process tokenizer for dry runs: the answer is
  ``tok_`` plus the SHA-256 of the body, the same token the masking service issues for
  a given document.
"""

from __future__ import annotations

import gzip
import hashlib
import threading
from dataclasses import dataclass, field
from typing import Any, Callable


@dataclass
class Request:
    url: str | None
    body: str | None
    method: str = "POST"
    context: dict = field(default_factory=dict)


@dataclass
class Response:
    """``text`` None means the call produced no result at all (it is retried)."""
    status: int | None
    text: str | None


class Client:
    def send(self, request: Request, timeout: float) -> Response:
        raise NotImplementedError

    def close(self) -> None:
        pass


class Transport:
    """Picklable description of a transport; ``open`` runs on the executor."""

    def open(self) -> Client:
        raise NotImplementedError


# Per-thread call context: the row clock and the row's context columns, visible to
# adapters and lookup functions while they serve one row.
_local = threading.local()


def current_clock():
    return getattr(_local, "clock", None)


def current_context() -> dict:
    return getattr(_local, "context", {})


def current_deadline() -> float | None:
    """When the current row's time is over, on its clock; None outside a call."""
    return getattr(_local, "deadline", None)


def _set_call_context(clock, context: dict, deadline: float | None = None) -> None:
    _local.clock = clock
    _local.context = context
    _local.deadline = deadline


def tokenize_text(text: str) -> str:
    return "tok_" + hashlib.sha256(text.encode("utf-8")).hexdigest()


class _HttpClient(Client):
    def __init__(self, spec: "HttpTransport"):
        import requests

        from lakemask.operators.deadlines import DeadlineAdapter, Deadlines

        self.spec = spec
        self.deadlines = Deadlines()
        self.session = requests.Session()
        # Looking up proxies and .netrc in the environment on every request costs more
        # than the rest of the client; it is opt-in.
        self.session.trust_env = spec.trust_env
        adapter = spec.adapter_factory() if spec.adapter_factory else DeadlineAdapter(
            pool_connections=1, pool_maxsize=max(1, spec.pool_size), pool_block=True, max_retries=0)
        self.session.mount("http://", adapter)
        self.session.mount("https://", adapter)
        self._last = None  # the latest kind of request: host, URL, what is prepared of it, and settings

    def _prepared(self, url: str, data: bytes | None):
        """A request ready to be sent, and the session's settings for it.

        Preparing one costs more than the rest of a call, so what requests to one host have in
        common is prepared once.  Cookies are part of it: with any, each request is prepared anew.
        """
        import requests

        kind, last, cookies = ((url or "").split("/", 3)[:3], data is None), self._last, len(self.session.cookies)
        if last is None or last[0] != kind or cookies:
            headers = dict(self.spec.headers)
            if data is not None and self.spec.encoding == "gzip":
                headers["Content-Encoding"] = "gzip"
            if data is not None and self.spec.content_type:
                headers["Content-Type"] = self.spec.content_type
            common = self.session.prepare_request(requests.Request(self.spec.method, url, headers=headers))
            last = kind, url, common, self.session.merge_environment_settings(common.url, {}, True, None, None)
            if not cookies:
                self._last = last
        request = last[2].copy()
        if url != last[1]:
            request.prepare_url(url, None)
        if data is not None:
            request.prepare_body(data, None)
        return request, last[3]

    def send(self, request: Request, timeout: float) -> Response:
        data = None
        if self.spec.method != "GET" and request.body is not None:
            data = request.body.encode("utf-8")
            if self.spec.encoding == "gzip":
                data = gzip.compress(data, compresslevel=9)
        clock, deadline = current_clock(), current_deadline()
        left = timeout if deadline is None else (deadline - clock.now()) / 1000.0
        with self.deadlines.until(left):
            # A redirect is an answer like any other: following it would send the document elsewhere.
            prepared, settings = self._prepared(request.url, data)
            resp = self.session.send(prepared, timeout=(timeout, timeout), allow_redirects=False, **settings)
            with resp:
                return Response(resp.status_code, self._content(resp).decode("utf-8", errors="replace"))

    @staticmethod
    def _content(resp) -> bytes:
        """The whole answer, read as it comes in; an error once the row's time is over."""
        if resp.raw is None:  # an adapter may bring the content along
            return resp.content
        resp.raw.decode_content = True
        clock, deadline, pieces = current_clock(), current_deadline(), []
        while piece := resp.raw.read1():
            pieces.append(piece)
            if deadline is not None and clock.now() >= deadline:
                raise TimeoutError("deadline exceeded within an answer")
        if getattr(resp.raw, "length_remaining", None):
            raise ConnectionError("the answer ended early")
        return b"".join(pieces)

    def close(self) -> None:
        self.session.close()
        self.deadlines.close()


@dataclass(frozen=True)
class HttpTransport(Transport):
    """HTTP calls over at most ``pool_size`` connections per task; further calls wait for a free one."""
    method: str = "POST"
    encoding: str | None = None
    content_type: str | None = None
    headers: tuple = ()
    pool_size: int = 200
    adapter_factory: Callable[[], Any] | None = None
    trust_env: bool = False

    def open(self) -> Client:
        return _HttpClient(self)


def post_gzip(**kw) -> HttpTransport:
    """POST the UTF-8 document gzip-compressed with ``Content-Encoding: gzip``."""
    return HttpTransport(method="POST", encoding="gzip", **kw)


def post_json(**kw) -> HttpTransport:
    """POST the document uncompressed as ``application/json`` (sent as is, valid JSON or not)."""
    return HttpTransport(method="POST", content_type="application/json", **kw)


def get(**kw) -> HttpTransport:
    """GET the row's URL; the reply body is the answer."""
    return HttpTransport(method="GET", **kw)


class _FunctionClient(Client):
    def __init__(self, spec: "FunctionTransport"):
        self.spec = spec
        self.resource = spec.setup() if spec.setup else None

    def send(self, request: Request, timeout: float) -> Response:
        out = self.spec.call(self.resource, request, timeout)
        if out is None or isinstance(out, Response):
            return out if out is not None else Response(None, None)
        return Response(200, out)

    def close(self) -> None:
        if self.spec.teardown:
            self.spec.teardown(self.resource)


@dataclass(frozen=True)
class FunctionTransport(Transport):
    """A user's lookup: ``call(resource, request, timeout)`` returns text, a ``Response`` or None.

    ``setup()`` runs once per task and returns the resource; ``teardown(resource)`` runs
    once per task, also when the task fails.  Exceptions raised by ``call`` are retried.
    """
    call: Callable[[Any, Request, float], Any]
    setup: Callable[[], Any] | None = None
    teardown: Callable[[Any], None] | None = None

    def open(self) -> Client:
        return _FunctionClient(self)


class _TokenizerClient(Client):
    def send(self, request: Request, timeout: float) -> Response:
        return Response(200, tokenize_text(request.body if request.body is not None else (request.url or "")))


@dataclass(frozen=True)
class LocalTokenizer(Transport):
    def open(self) -> Client:
        return _TokenizerClient()
