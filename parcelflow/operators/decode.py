"""Decoding raw topic envelopes into typed event tables.

Every message is judged once: parsed strictly, checked for unknown fields, and each field
converted by its kind. A message that fails gets the first reason that applies:

  empty          value NULL or the empty text
  malformed      not strict JSON (truncated, NaN, ...)
  not_object     valid JSON that is not an object (null, arrays, scalars)
  unknown_field  a field outside the topic's schema
  bad_value      a present, non-null field that does not convert

``on_error`` decides what happens to rejected messages: ``quarantine`` (default) returns them
as a second table, ``drop`` discards them, ``fail`` stops the job at the first one. All of it
is built from column expressions, so the same decoder runs in batch and streaming queries.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from ..functions import json_fields as jf
from ..sources.topics import (INTERACTION_TOPIC, LISTING_TOPIC, MARKET_EVENT_TOPIC,
                              PRICE_CHANGE_TOPIC)

REASONS = ("empty", "malformed", "not_object", "unknown_field", "bad_value")
ON_ERROR = ("quarantine", "drop", "fail")


@dataclass(frozen=True)
class Field:
    wire: str        # camelCase name in the message
    column: str      # snake_case column name
    kind: str        # text | id | double | int | timestamp
    default_zero: bool = False  # a missing or null value becomes 0 instead of NULL


_SQL_TYPES = {"text": "string", "id": "string", "double": "double", "int": "int",
              "long": "bigint", "timestamp": "timestamp"}

LISTING_FIELDS = (
    Field("propertyId", "property_id", "text"),
    Field("neighborhoodId", "neighborhood_id", "id"),
    Field("propertyTypeId", "property_type_id", "id"),
    Field("price", "price", "double", True),
    Field("bedrooms", "bedrooms", "int", True),
    Field("bathrooms", "bathrooms", "double", True),
    Field("squareFeet", "square_feet", "int", True),
    Field("lotSizeSquareFeet", "lot_size_sqft", "int", True),
    Field("yearBuilt", "year_built", "int", True),
    Field("latitude", "latitude", "double", True),
    Field("longitude", "longitude", "double", True),
    Field("timestamp", "timestamp", "timestamp"),
)
PRICE_CHANGE_FIELDS = (
    Field("propertyId", "property_id", "text"),
    Field("oldPrice", "old_price", "double", True),
    Field("newPrice", "new_price", "double", True),
    Field("changeAmount", "change_amount", "double", True),
    Field("changePercentage", "change_percentage", "double", True),
    Field("changeReason", "change_reason", "text"),
    Field("timestamp", "timestamp", "timestamp"),
)
INTERACTION_FIELDS = (
    Field("propertyId", "property_id", "text"),
    Field("userId", "user_id", "text"),
    Field("sessionId", "session_id", "text"),
    Field("interactionType", "interaction_type", "text"),
    Field("deviceType", "device_type", "text"),
    Field("source", "source", "text"),
    Field("timestamp", "timestamp", "timestamp"),
)
MARKET_EVENT_FIELDS = (
    Field("eventType", "event_type", "text"),
    Field("neighborhoodId", "neighborhood_id", "id"),
    Field("neighborhoodName", "neighborhood_name", "text"),
    Field("impactScore", "impact_score", "double", True),
    Field("description", "description", "text"),
    Field("timestamp", "timestamp", "timestamp"),
)
TOPIC_FIELDS = {
    LISTING_TOPIC: LISTING_FIELDS,
    PRICE_CHANGE_TOPIC: PRICE_CHANGE_FIELDS,
    INTERACTION_TOPIC: INTERACTION_FIELDS,
    MARKET_EVENT_TOPIC: MARKET_EVENT_FIELDS,
}

ARRIVAL = "arrival"  # the envelope timestamp, carried for arrival-time windows
REJECT_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp", "reason"]


class Decoded(NamedTuple):
    rows: DataFrame
    rejects: DataFrame


def column_type(field: Field) -> str:
    """The SQL type of a field's column."""
    return _SQL_TYPES[field.kind]


def typed_columns(fields: tuple[Field, ...]) -> list[str]:
    return [f.column for f in fields] + ["partition", "offset"]


def _wire_names(field_sets) -> list[str]:
    names: list[str] = []
    for fields in field_sets:
        for f in fields:
            if f.wire not in names:
                names.append(f.wire)
    return names


def _raw_col(wire: str) -> str:
    return f"_raw_{wire}"


def _kind_col(wire: str) -> str:
    return f"_kind_{wire}"


def _staged(raw: DataFrame, field_sets) -> DataFrame:
    """Parse each value once, then read each wire field and its JSON type once.

    Every later expression refers to these columns instead of re-parsing the text; the
    optimizer does not merge the stages back because the parse and field reads are costly.
    """
    names = _wire_names(field_sets)
    parsed = raw.withColumn("_parsed", jf.parse(F.col("value")))
    objects = parsed.withColumn("_obj", jf.as_object(F.col("_parsed")))
    fields = objects.select("*", *[jf.field(F.col("_obj"), n).alias(_raw_col(n)) for n in names])
    return fields.select("*", *[jf.kind_of(F.col(_raw_col(n))).alias(_kind_col(n)) for n in names])


def _judgement(fields: tuple[Field, ...]) -> tuple[Column, list[Column]]:
    """The reject reason (NULL when valid) and the typed field columns for one schema, over
    the columns made by ``_staged``."""
    value, obj = F.col("value"), F.col("_obj")
    # A parsed object holds each key once, so a field outside the schema exists exactly when
    # the object holds more keys than the schema fields it contains.
    known = None
    for f in fields:
        here = F.col(_raw_col(f.wire)).isNotNull().cast("int")
        known = here if known is None else known + here
    unknown = F.size(obj) > known
    typed: list[Column] = []
    all_convert = None
    for f in fields:
        val, ok = jf.convert(F.col(_raw_col(f.wire)), f.kind, jf.written(value, f"$.{f.wire}"), F.col(_kind_col(f.wire)))
        if f.default_zero:
            val = F.coalesce(val, F.lit(0).cast(_SQL_TYPES[f.kind]))
        typed.append(val.cast(_SQL_TYPES[f.kind]))
        all_convert = ok if all_convert is None else all_convert & ok
    reason = (F.when(value.isNull() | (value == ""), F.lit("empty"))
              .when(F.col("_parsed").isNull(), F.lit("malformed"))
              .when(obj.isNull(), F.lit("not_object"))
              .when(unknown, F.lit("unknown_field"))
              .when(~all_convert, F.lit("bad_value")))
    return reason, typed


def judge(raw: DataFrame, fields: tuple[Field, ...]) -> DataFrame:
    """Attach the typed fields and a ``reason`` (NULL for valid messages) to every envelope."""
    reason, typed = _judgement(fields)
    return _staged(raw, [fields]).select(
        "topic", "key", "value", "partition", "offset",
        F.col("timestamp").alias(ARRIVAL),
        opaque(reason.alias("reason"), *[c.alias(f.column) for f, c in zip(fields, typed)]),
    )


def opaque(*columns: Column) -> Column:
    """Emit ``columns`` through a one-row generator.

    Filters on the judgement (``reason IS NULL``) would otherwise be pushed below the
    projections that parse each message once, copying the whole parse into the filter for
    every field it checks. Predicates on generator output stay above the generator.
    """
    return F.inline(F.array(F.struct(*columns)))


def decode(raw: DataFrame, fields: tuple[Field, ...], on_error: str = "quarantine",
           keep_arrival: bool = False) -> Decoded:
    """Split envelopes of one topic into typed rows and rejected messages.

    ``raw`` must already be restricted to the topic. Rows keep repeats; only the message's
    partition and offset are added to the typed fields (and the arrival time when asked).
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    judged = judge(raw, fields)
    if on_error == "fail":
        judged = judged.withColumn(
            "reason",
            F.when(F.col("reason").isNotNull(),
                   F.raise_error(F.concat(F.lit("undecodable message ("), F.col("reason"),
                                          F.lit(") at "), F.col("topic"), F.lit("/"),
                                          F.col("partition").cast("string"), F.lit("@"),
                                          F.col("offset").cast("string")))))
    out = typed_columns(fields) + ([ARRIVAL] if keep_arrival else [])
    rows = judged.where(F.col("reason").isNull()).select(*out)
    rejects = judged.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "key", "value",
        F.col(ARRIVAL).alias("timestamp"), "reason")
    return Decoded(rows, rejects)


def _topic(raw: DataFrame, topic: str) -> DataFrame:
    return raw.where(F.col("topic") == topic)


def decode_listings(raw: DataFrame, on_error: str = "quarantine",
                    keep_arrival: bool = False) -> Decoded:
    return decode(_topic(raw, LISTING_TOPIC), LISTING_FIELDS, on_error, keep_arrival)


def decode_price_changes(raw: DataFrame, on_error: str = "quarantine",
                         keep_arrival: bool = False) -> Decoded:
    return decode(_topic(raw, PRICE_CHANGE_TOPIC), PRICE_CHANGE_FIELDS, on_error, keep_arrival)


def decode_interactions(raw: DataFrame, on_error: str = "quarantine",
                        keep_arrival: bool = False) -> Decoded:
    return decode(_topic(raw, INTERACTION_TOPIC), INTERACTION_FIELDS, on_error, keep_arrival)


def decode_market_events(raw: DataFrame, on_error: str = "quarantine",
                         keep_arrival: bool = False) -> Decoded:
    return decode(_topic(raw, MARKET_EVENT_TOPIC), MARKET_EVENT_FIELDS, on_error, keep_arrival)


def judge_all(raw: DataFrame) -> DataFrame:
    """Judge envelopes of all four event topics in one pass, each by its own schema.

    Returns topic, partition, offset, key, value, arrival and reason (NULL when accepted);
    envelopes of other topics are left out. Only the reason is computed, so one projection
    choosing the schema by topic serves all topics in a single scan.
    """
    reason = None
    for topic, fields in TOPIC_FIELDS.items():
        r, _ = _judgement(fields)
        reason = (F.when(F.col("topic") == topic, r) if reason is None
                  else reason.when(F.col("topic") == topic, r))
    staged = _staged(raw.where(F.col("topic").isin(*TOPIC_FIELDS)), TOPIC_FIELDS.values())
    return staged.select("topic", "partition", "offset", "key", "value",
                         F.col("timestamp").alias(ARRIVAL), opaque(reason.alias("reason")))


def judge_wide(raw: DataFrame) -> DataFrame:
    """Decode all four event topics into one wide typed table.

    Each topic is decoded by its own compact projection over its own rows (the topic filter
    reaches the scan) and the four results are stacked; a typed column is NULL for topics
    that do not have it. ``reason`` marks rejected messages, which keep their key and value
    for the quarantine, while accepted rows drop the raw value.
    """
    types: dict[str, str] = {}
    for fields in TOPIC_FIELDS.values():
        for f in fields:
            types.setdefault(f.column, _SQL_TYPES[f.kind])
    parts = []
    for topic, fields in TOPIC_FIELDS.items():
        judged = judge(raw.where(F.col("topic") == topic), fields)
        rejected = F.col("reason").isNotNull()
        own = {f.column for f in fields}
        parts.append(judged.select(
            "topic", "partition", "offset", ARRIVAL, "reason",
            F.when(rejected, F.col("key")).alias("key"),
            F.when(rejected, F.col("value")).alias("value"),
            *[F.col(c) if c in own else F.lit(None).cast(t).alias(c) for c, t in types.items()]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
