"""Find secrets in text: assignments, access keys and hexadecimal strings by pattern, and keys and
signed tokens whose decoded structure proves them."""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
# Kinds of spans, in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "signed_token", "private_key")

# Signed tokens begin with the encoding of '{"'. Encoded keys are ASN.1 sequences, whose first byte
# is 30 in hexadecimal and gives M in base64, or begin with the encoding of "openssh-key-v1".
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")
BASE64 = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\n))(?:M|b3Bl)[A-Za-z0-9+/]{39,}")
# The next line of a wrapped key, which may be indented or follow an escaped line break.
NEXT_LINE = re.compile(r"[ \t]*(?:\r?\n|(?:\\+r)?\\+n)[ \t]*([A-Za-z0-9+/]+)")
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{78,}")
OPENSSH = b"openssh-key-v1\0"


def asn1_parts(data: bytes) -> list[tuple[int, bytes]] | None:
    """The elements ``(tag, content)`` that fill ``data`` exactly, or None if lengths don't fit."""
    parts, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            digits = size & 0x7F
            if not 1 <= digits <= 4 or at + digits > len(data):
                return None
            size, at = int.from_bytes(data[at:at + digits], "big"), at + digits
        if at + size > len(data):
            return None
        parts.append((tag, data[at:at + size]))
        at += size
    return parts


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a private key: an ASN.1 sequence of a version and either the integers of an
    RSA or DSA key, or an algorithm or secret in nested elements; or an OpenSSH key, a magic string
    and length-prefixed fields."""
    if data.startswith(OPENSSH):
        at = len(OPENSSH)
        for _ in range(3):  # cipher, key derivation and its options
            size = int.from_bytes(data[at:at + 4], "big")
            at += 4 + size
            if at > len(data):
                return False
        return at + 4 <= len(data) and int.from_bytes(data[at:at + 4], "big") >= 1
    outer = asn1_parts(data)
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = asn1_parts(outer[0][1])
    if not inner or len(inner) < 2 or inner[0] not in ((2, b"\0"), (2, b"\1")):
        return False
    tags = [tag for tag, _ in inner[1:]]
    if tags[:2] == [0x30, 4]:  # an algorithm, then the wrapped key
        named = asn1_parts(inner[1][1])
        return bool(named) and named[0][0] == 6
    return tags[0] == 4 or len(tags) >= 5 and set(tags) == {2}


def _decoded(text: str) -> bytes:
    """Base64 of either alphabet, with or without padding; empty if it is none."""
    text = re.sub(r"[\s=]", "", text).replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def _key_size(data: bytes) -> int | None:
    """Size in bytes of the key that starts ``data``, by its own lengths; 0 if none starts there, None
    if an OpenSSH key has no end in it."""
    if data.startswith(OPENSSH):
        at = len(OPENSSH)
        for field in range(5):  # cipher, key derivation, its options, public key, private part
            at += 4 * (field == 3)  # the number of keys, which is always 1
            at += 4 + int.from_bytes(data[at:at + 4], "big")
        return at if at <= len(data) else None
    size, at = data[1], 2
    if size >= 0x80:
        at += size & 0x7F
        size = int.from_bytes(data[2:at], "big")
    return at + size if data[0] == 0x30 and data[at:at + 3] in (b"\2\1\0", b"\2\1\1") else 0


def encoded_keys(text: str) -> list[tuple[int, int]]:
    """Places of private keys in base64. A key ends where its own lengths say, whatever follows it."""
    def taken(first: re.Match, most: float) -> tuple[str, int]:
        """Up to ``most`` characters of base64 from a match on, over several lines, and their end."""
        parts, count, end = [first[0]], len(first[0]), first.end()
        while count < most and (line := NEXT_LINE.match(text, end)):
            parts.append(line[1])
            count, end = count + len(line[1]), line.end()
        extra = max(count - most, 0)
        joined = "".join(parts)
        return (joined[:-extra], end - extra) if extra else (joined, end)

    found, end = [], 0
    for m in BASE64.finditer(text):
        if m.start() < end:
            continue
        head = _decoded(m[0][:40])
        if head.startswith(OPENSSH):
            whole = taken(m, float("inf"))[0]
            head = _decoded(whole[:len(whole) // 4 * 4])
        size = _key_size(head)
        if size == 0:
            continue
        need = float("inf") if size is None else -(-size * 4 // 3)
        key, stop = taken(m, need)
        if is_private_key(head if size is None else _decoded(key)):
            end = stop + len(re.match("={0,2}", text[stop:stop + 2])[0])
            found.append((m.start(), end))
    return found


def is_signed_token(text: str) -> bool:
    """Whether a dotted string is a signed token: a JSON header that names an algorithm, a JSON
    body and a signature."""
    header, body, signature = text.split(".")
    try:
        named = json.loads(_decoded(header))
        return isinstance(named, dict) and isinstance(named.get("alg"), str) and isinstance(
            json.loads(_decoded(body)), dict) and bool(_decoded(signature))
    except (ValueError, RecursionError):
        return False


def secret_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans ``(start, kind, end)`` of a text in code points, sorted; ``kind`` counts in ``KINDS``."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found += [(m.start(), 3, m.end()) for m in TOKEN.finditer(text) if is_signed_token(m[0])]
    found += [(start, 4, end) for start, end in encoded_keys(text)]
    found += [(m.start(), 4, m.end()) for m in HEX_KEY.finditer(text)
              if len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0]))]
    return sorted(found)


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key`` and ``spans``, an array of ``(kind, start, end)`` ordered by
    start and kind, in code points with the end exclusive. Null texts are empty."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secret_spans(t or "")]
                     for t in batch.column("_text").to_pylist()]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("_key"), pa.array(spans, kind)], ["_key", "spans"])

    return (docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
            .mapInArrow(scan, f"_key {dict(docs.dtypes)[key]}, spans array<struct<kind: string, start: int, end: int>>")
            .withColumnRenamed("_key", key))
