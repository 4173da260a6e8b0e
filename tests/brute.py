"""A plain-Python statement of the envelope rules, row by row, used as a brute-force check."""

from __future__ import annotations

import json
import re
from decimal import Decimal, InvalidOperation

ENVELOPE = {"schema", "payload"}
PAYLOAD = {"patch", "filter", "op", "updateDescription", "after", "source", "ts_ms", "transaction"}
SOURCE = {"ord", "rs", "h", "txnNumber", "stxnid", "collection", "version", "lsid", "sequence",
          "connector", "name", "tord", "ts_ms", "snapshot", "db"}
PAYLOAD_TEXT = ("patch", "filter", "op", "after")
SOURCE_TEXT = ("rs", "h", "txnNumber", "stxnid", "collection", "version", "lsid", "sequence",
               "connector", "name", "tord", "db")


class _Dup(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def _bad_constant(_):
    raise ValueError("constant")


_DEC = json.JSONDecoder(object_pairs_hook=_pairs, parse_constant=_bad_constant)


def clean(line: str) -> str:
    if line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def parse(line: str):
    s = clean(line)
    try:
        obj, _ = _DEC.raw_decode(s.lstrip(" \t\n\r"))
    except (ValueError, _Dup):
        return None
    return obj


def _num(x):
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, (int, float)):
        return Decimal(str(x))
    if isinstance(x, str):
        try:
            d = Decimal(x.strip())
        except InvalidOperation:
            return None
        return d if d.is_finite() else None
    return None


def reason(line: str):
    s = clean(line)
    if re.fullmatch(r"[ \t\n\x0b\f\r]*", s):
        return "blank_line"
    obj = parse(line)
    if not isinstance(obj, dict):
        return "malformed_json"
    p = obj.get("payload")
    src = p.get("source") if isinstance(p, dict) else None
    if set(obj) - ENVELOPE or (isinstance(p, dict) and set(p) - PAYLOAD) or (
            isinstance(src, dict) and set(src) - SOURCE):
        return "unknown_field"
    if p is None:
        return "missing_payload"
    if not isinstance(p, dict):
        return "bad_type"
    if src is None:
        return "missing_source"
    if not isinstance(src, dict):
        return "bad_type"
    for f in PAYLOAD_TEXT:
        if isinstance(p.get(f), (dict, list)):
            return "bad_type"
    for f in SOURCE_TEXT:
        if isinstance(src.get(f), (dict, list)):
            return "bad_type"
    snap = src.get("snapshot")
    if snap is not None and not (isinstance(snap, bool) or snap in ("true", "false", "last", "incremental")):
        return "bad_type"
    for holder, key, lo, hi in ((src, "ord", -2**31, 2**31 - 1), (src, "ts_ms", -2**63, 2**63 - 1),
                                (p, "ts_ms", -2**63, 2**63 - 1)):
        if key in holder and holder[key] is not None:
            n = _num(holder[key])
            if n is None or not (lo <= int(n) <= hi):
                return "bad_type"
    return None


def integer(x) -> int:
    n = _num(x)
    return 0 if n is None else int(n)


def snapshot(x):
    if x is True or x in ("true", "last", "incremental"):
        return True
    if x is False or x == "false":
        return False
    return None
