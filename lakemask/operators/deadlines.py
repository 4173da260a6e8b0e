"""HTTP connections that a call loses at its deadline.

A socket timeout only limits the time between two pieces of an answer, so an answer that drips
could hold its slot for ever.  Here, one thread per client watches the deadlines of all its
calls and shuts down the connection of a call that is still waiting: the read then ends at once.
"""

from __future__ import annotations

import itertools
import socket
import threading
import time
from contextlib import contextmanager

from requests.adapters import HTTPAdapter
from urllib3 import HTTPConnectionPool, HTTPSConnectionPool
from urllib3.connection import HTTPConnection, HTTPSConnection

_call = threading.local()  # the call that this thread serves


class _Watched:
    """A connection that tells the current call which socket it uses."""

    def connect(self):
        super().connect()
        self._note()

    def putrequest(self, *args, **kw):
        self._note()  # a connection from the pool is open already
        return super().putrequest(*args, **kw)

    def _note(self):
        if getattr(_call, "sockets", None) is not None and self.sock is not None:
            _call.sockets.append(self.sock)


class _Plain(_Watched, HTTPConnection):
    pass


class _Tls(_Watched, HTTPSConnection):
    pass


class _PlainPool(HTTPConnectionPool):
    ConnectionCls = _Plain


class _TlsPool(HTTPSConnectionPool):
    ConnectionCls = _Tls


class DeadlineAdapter(HTTPAdapter):
    """The usual adapter, with connections that can be ended from outside."""

    def init_poolmanager(self, *args, **kw):
        super().init_poolmanager(*args, **kw)
        self.poolmanager.pool_classes_by_scheme = {"http": _PlainPool, "https": _TlsPool}

    def proxy_manager_for(self, *args, **kw):
        manager = super().proxy_manager_for(*args, **kw)
        manager.pool_classes_by_scheme = {"http": _PlainPool, "https": _TlsPool}
        return manager


class Deadlines:
    """Shuts down the connections of calls that are not over at their time."""

    def __init__(self):
        self._calls: dict[int, tuple[float, list]] = {}  # those under way: when their time is over, and their sockets
        self._wake = float("inf")  # when the thread looks again
        self._changed = threading.Condition()
        self._number = itertools.count()
        self._open = True
        threading.Thread(target=self._watch, name="deadlines", daemon=True).start()

    @contextmanager
    def until(self, seconds: float):
        """Limits what this thread does within the block to ``seconds``."""
        sockets: list[socket.socket] = []
        _call.sockets = sockets
        end, number = time.monotonic() + seconds, next(self._number)
        with self._changed:
            self._calls[number] = end, sockets
            if end < self._wake:
                self._wake = end
                self._changed.notify()
        try:
            yield
        finally:
            _call.sockets = None
            with self._changed:
                self._calls.pop(number, None)

    def _watch(self) -> None:
        with self._changed:
            while self._open:
                now = time.monotonic()
                if self._wake <= now:
                    for number in [n for n, (end, _) in self._calls.items() if end <= now]:
                        for sock in self._calls.pop(number)[1]:
                            try:
                                socket.socket.shutdown(sock, socket.SHUT_RDWR)
                            except OSError:
                                pass  # closed by the other side
                    self._wake = min((end for end, _ in self._calls.values()), default=float("inf"))
                self._changed.wait(min(self._wake - now, threading.TIMEOUT_MAX))

    def close(self) -> None:
        with self._changed:
            self._open = False
            self._changed.notify()
