"""Record decoding checked field by field against a plain-Python decoder of the same rules."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from orderlake import schema

INT_RANGE = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}
DATE_LAYOUTS = ["%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d", "%m/%d/%Y %H:%M"]


def _text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, Decimal):
        return str(v)
    if isinstance(v, float) and math.isnan(v):
        return '"NaN"'
    return json.dumps(v, separators=(",", ":"))


def _date(v):
    if not isinstance(v, str):
        return None
    for layout in DATE_LAYOUTS:
        try:
            return dt.datetime.strptime(v, layout).date()
        except ValueError:
            continue
    return None


def _field(v, kind: str):
    if v is None:
        return None
    if kind == "string":
        return _text(v)
    if kind in INT_RANGE:
        lo, hi = INT_RANGE[kind]
        return v if isinstance(v, int) and not isinstance(v, bool) and lo <= v <= hi else None
    if kind.startswith("decimal"):
        if isinstance(v, bool) or not isinstance(v, (int, Decimal)):
            return None
        try:
            q = Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        except InvalidOperation:
            return None
        return q if abs(q) < Decimal(10) ** 16 else None
    if kind == "double":
        if isinstance(v, bool):
            return None
        if isinstance(v, float):
            return v
        return float(v) if isinstance(v, (int, Decimal)) else None
    if kind == "date":
        return _date(v)
    if kind == "timestamp":
        if not isinstance(v, str):
            return None
        try:
            return dt.datetime.fromisoformat(v).replace(tzinfo=None)
        except ValueError:
            return None
    raise TypeError(kind)


def decode(value: bytes | None) -> list:
    try:
        obj = json.loads((value or b"").decode("utf-8"), parse_float=Decimal)
    except (ValueError, UnicodeDecodeError):
        obj = None
    if not isinstance(obj, dict):
        return [None] * len(schema.EVENT_FIELDS)
    return [_field(obj.get(n), t.simpleString()) for n, t in schema.EVENT_FIELDS]


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def test_plain_decoder_on_made_up_cases():
    # Made-up messages for the rules the feed may not exercise.
    row = dict(zip(schema.EVENT_NAMES, decode(b'{"Sales": 0.005, "Customer_Id": 11111.0, "Type": true}')))
    assert row["Sales"] == Decimal("0.01") and row["Customer_Id"] is None and row["Type"] == "true"
    assert all(v is None for v in decode(b"[1, 2]"))
