"""Brute-force Python versions of jobs, used as test oracles on small tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

NUMERIC = re.compile(r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$")
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$")

FIELDS = {
    "property-listings": [
        ("propertyId", "property_id", "text", False), ("neighborhoodId", "neighborhood_id", "id", False),
        ("propertyTypeId", "property_type_id", "id", False), ("price", "price", "double", True),
        ("bedrooms", "bedrooms", "int", True), ("bathrooms", "bathrooms", "double", True),
        ("squareFeet", "square_feet", "int", True), ("lotSizeSquareFeet", "lot_size_sqft", "int", True),
        ("yearBuilt", "year_built", "int", True), ("latitude", "latitude", "double", True),
        ("longitude", "longitude", "double", True), ("timestamp", "timestamp", "timestamp", False)],
    "price-changes": [
        ("propertyId", "property_id", "text", False), ("oldPrice", "old_price", "double", True),
        ("newPrice", "new_price", "double", True), ("changeAmount", "change_amount", "double", True),
        ("changePercentage", "change_percentage", "double", True),
        ("changeReason", "change_reason", "text", False), ("timestamp", "timestamp", "timestamp", False)],
    "property-interactions": [
        ("propertyId", "property_id", "text", False), ("userId", "user_id", "text", False),
        ("sessionId", "session_id", "text", False), ("interactionType", "interaction_type", "text", False),
        ("deviceType", "device_type", "text", False), ("source", "source", "text", False),
        ("timestamp", "timestamp", "timestamp", False)],
    "market-events": [
        ("eventType", "event_type", "text", False), ("neighborhoodId", "neighborhood_id", "id", False),
        ("neighborhoodName", "neighborhood_name", "text", False),
        ("impactScore", "impact_score", "double", True), ("description", "description", "text", False),
        ("timestamp", "timestamp", "timestamp", False)],
}


class _Bad(Exception):
    pass


def _no_constants(name):
    raise ValueError(name)


class _Written(float):
    """A number that remembers how it was written."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


def strict_json(text):
    return json.loads(text, parse_constant=_no_constants, parse_float=_Written)


def _number_text(v):
    return v.text if isinstance(v, _Written) else str(v)


def _convert(v, kind):
    if kind == "text":
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, str):
            return v
        if isinstance(v, (int, float)):
            return _number_text(v)
        raise _Bad
    if kind == "id":
        if isinstance(v, bool) or not isinstance(v, (str, int, float)):
            raise _Bad
        return v if isinstance(v, str) else _number_text(v)
    if kind in ("double", "int"):
        if isinstance(v, bool):
            raise _Bad
        if isinstance(v, (int, float)):
            x = float(v)
        elif isinstance(v, str) and NUMERIC.match(v):
            x = float(v)
        else:
            raise _Bad
        if kind == "double":
            return x
        if math.isnan(x) or math.isinf(x):
            raise _Bad
        i = int(x)
        if not -2**31 <= i < 2**31:
            raise _Bad
        return i
    if kind == "timestamp":
        if isinstance(v, str) and ISO.match(v):
            return dt.datetime.fromisoformat(v)
        raise _Bad
    raise ValueError(kind)


def judge(topic, value):
    """(reason, typed dict) for one message of an event topic, by the decoding rules."""
    if value is None or value == "":
        return "empty", None
    try:
        obj = strict_json(value)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "not_object", None
    fields = FIELDS[topic]
    names = {f[0] for f in fields}
    if any(k not in names for k in obj):
        return "unknown_field", None
    out = {}
    for wire, col, kind, zero in fields:
        v = obj.get(wire)
        if v is None:
            out[col] = (0 if kind == "int" else 0.0) if zero else None
            continue
        try:
            out[col] = _convert(v, kind)
        except _Bad:
            return "bad_value", None
    return None, out


def decode(envelopes, topic):
    rows = []
    for e in envelopes:
        if e["topic"] != topic:
            continue
        reason, typed = judge(topic, e["value"])
        if reason is None:
            typed.update(partition=e["partition"], offset=e["offset"], arrival=e["timestamp"])
            rows.append(typed)
    return rows


def tumbling(t: dt.datetime, minutes: int) -> dt.datetime:
    epoch = dt.datetime(1970, 1, 1)
    naive = t.replace(tzinfo=None) if t.tzinfo is None else t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    size = dt.timedelta(minutes=minutes)
    return epoch + ((naive - epoch) // size) * size


def windowed(rows, key, minutes, time_of):
    groups = defaultdict(list)
    for r in rows:
        groups[(tumbling(time_of(r), minutes), r[key])].append(r)
    return groups
