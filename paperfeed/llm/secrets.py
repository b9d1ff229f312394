"""Secrets in texts: known assignments and key shapes, and encoded keys confirmed by structure.

Plain patterns find assigned passwords and tokens, access keys and long hex strings. Keys that no
keyword announces look like any other base64 or hex run, so those runs are decoded and reported
only when the bytes parse: nested length fields of a DER key must fill their parents exactly, an
SSH key must be a chain of length-prefixed fields, and a signed token must start with a JSON
header that names its algorithm. Public keys, certificates and signatures parse as well, but their
fields differ from a private key's, and they are no secrets.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans of equal start are listed.
KINDS = ("assign", "access", "hex", "signed_token", "encoded_key")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
MIN_ASSIGNED = 12
# A greedy run that is too short holds no match anywhere, so these two state their minimum length.
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

# Possessive, so that a run without the dots of a token is read once only.
SIGNED = re.compile(r"([A-Za-z0-9_-]++)(\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*+)?")
# An encrypted key may name its cipher and start value in two header lines.
ARMOUR = re.compile(
    r"-----BEGIN ([A-Z0-9 ]{0,40}PRIVATE KEY)-----"
    r"(?:(?:\\+[nrt]|\s)*Proc-Type: ?4,ENCRYPTED(?:\\+[nrt]|\s)+DEK-Info: ?[A-Z0-9-]+,([0-9A-Fa-f]+))?"
    r"([A-Za-z0-9+/=\s\\]+)-----END \1-----"
)
# Inside a quoted string, such as a JSON value, line breaks are written as escapes and slashes may be.
BREAKS = re.compile(r"\\+[nrt]|[\s\\]+")
ENCODED = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
HEX_KEY = re.compile(r"(?:[0-9a-f]{2}){32,}|(?:[0-9A-F]{2}){32,}")
INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30
MAX_VERSION = 3
SSH_MAGIC = b"openssh-key-v1\0"


def unbase64(text: str) -> bytes:
    """The bytes of base64 text of either alphabet, padding optional; none if it is malformed."""
    text = text.rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def der_fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of DER fields that fill ``data`` exactly, or None."""
    fields, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            wide = size & 0x7F
            if not 1 <= wide <= 4 or at + wide > len(data):
                return None
            size, at = int.from_bytes(data[at : at + wide], "big"), at + wide
        if at + size > len(data):
            return None
        fields.append((tag, data[at : at + size]))
        at += size
    return fields


def is_private_der(data: bytes) -> bool:
    """Whether the bytes are one DER sequence with the fields of a private key, plain or encrypted.

    A plain one starts with a small version number. An encrypted one is the cipher's name and a
    string of bytes. Public keys start with a large number or end with a string of bits.
    """
    outer = der_fields(data)
    if not outer or len(outer) != 1:
        return False
    inner = der_fields(outer[0][1])
    if not inner or len(inner) < 2 or any(der_fields(x) is None for tag, x in inner if tag == SEQUENCE):
        return False
    (tag, first), (second, _) = inner[:2]
    if tag == INTEGER:
        return len(first) == 1 and first[0] <= MAX_VERSION
    return tag == SEQUENCE and first[:1] == bytes([OBJECT_ID]) and second == OCTETS and len(inner) == 2


def is_private_ssh(data: bytes) -> bool:
    """Whether SSH's private key format holds: cipher, key derivation with its options, a count, keys."""
    at, fields = len(SSH_MAGIC), 0
    while at + 4 <= len(data):
        # The fourth number counts the keys; all others are lengths.
        at += 4 + (int.from_bytes(data[at : at + 4], "big") if fields != 3 else 0)
        fields += 1
    return at == len(data) and fields >= 6


def is_key(data: bytes) -> bool:
    """Whether the bytes are a private key."""
    if data.startswith(SSH_MAGIC):
        return is_private_ssh(data)
    return data[:1] == bytes([SEQUENCE]) and is_private_der(data)


def is_armoured_key(armour: re.Match) -> bool:
    """Whether the armour holds a private key, or whole cipher blocks under a header with a start value."""
    data = unbase64(BREAKS.sub("", armour[3]))
    if armour[2]:
        block = len(armour[2]) // 2
        return block in (8, 16) and len(data) > 0 and len(data) % block == 0
    return is_key(data)


def signed_tokens(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every signed token: a header and two more parts, joined by dots."""
    at = text.find("eyJ")
    while at >= 0:
        token = SIGNED.match(text, at)
        whole = bool(token[2]) and is_signed_header(token[1])
        if whole:
            yield token.span()
        at = text.find("eyJ", token.end() if whole else token.end(1))


def is_signed_header(text: str) -> bool:
    try:
        header = json.loads(unbase64(text))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str | None) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of every secret, in code points, by start and then kind."""
    text = text or ""
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    found += [(a, "signed_token", b) for a, b in signed_tokens(text)]
    keys = {(m.start(), m.end()) for m in ENCODED.finditer(text) if is_key(unbase64(m[0]))}
    keys |= {(m.start(), m.end()) for m in HEX_KEY.finditer(text) if is_key(bytes.fromhex(m[0]))}
    if "-----BEGIN " in text:
        armoured = [(m.start(), m.end()) for m in ARMOUR.finditer(text) if is_armoured_key(m)]
        keys = {k for k in keys if not any(a <= k[0] and k[1] <= b for a, b in armoured)} | {*armoured}
    found += [(a, "encoded_key", b) for a, b in keys]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1]), s[2]))


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, secrets``: the spans of secrets in each whole text, one row per input row.

    Spans hold their kind, start and exclusive end in code points. A null or empty text has none;
    spans of different kinds may overlap. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[{"kind": k, "start": a, "end": b} for a, k, b in find_secrets(t.as_py())] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, SPANS)], names=[id_col, "secrets"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, secrets array<struct<kind: string, start: int, end: int>>"
    )


def span_text(spans) -> F.Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, text_col: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """The same rows and columns with every secret in the text replaced by ``mask``.

    Overlapping secrets become one mask. Null texts stay null.
    """

    def cover(text: str | None) -> str | None:
        out, at = [], 0
        for start, _, end in find_secrets(text):
            if start >= at:
                out += [text[at:start], mask]
            at = max(at, end)
        return "".join([*out, text[at:]]) if out else text

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(cover, na_action="ignore")

    return docs.withColumn(text_col, masked(text_col))
