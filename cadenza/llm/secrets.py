"""Find credentials in texts: known patterns, and structures that prove a secret.

Three patterns report by their form alone: assignments (``password = ...``),
access-key ids (``AKIA...``) and long hexadecimal runs. Anything else that looks
like encoded data is decoded first and reported only if its content parses:

* ``key``: base64 (also over several lines) or hexadecimal text that decodes to a
  private key, either an ASN.1 structure whose nested lengths fit exactly or the
  OpenSSH container with its length-prefixed fields. Lines may be indented, quoted by
  ``>`` or joined by escaped line breaks, as in JSON, and a key file may itself be encoded
  again, up to ``MAX_NESTING`` times;
* ``signed``: a three-part signed token whose header is a JSON object naming an
  algorithm and whose payload is a JSON object.

A NULL text counts as empty. Spans are code-point offsets, end exclusive.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Order of kinds that start at the same place.
KINDS = ("assign", "access", "hex", "key", "signed")

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: A line break, real or escaped, with the indentation or quotation marks of the next line.
BREAK = r"(?:(?:\\+[rn])+|\r?\n)[ \t>]*"
#: Full lines, and perhaps a shorter last one, which may as well be the text that follows.
#: The letter of an escaped character isn't part of what follows it.
ENCODED = re.compile(
    r"(?:(?<![A-Za-z0-9+/_-])(?!(?<=\\)[rnt])|(?<=\\[rnt]))"
    rf"([A-Za-z0-9+/_-]{{40,}}(?:{BREAK}[A-Za-z0-9+/]{{40,}})*={{0,2}})(?:{BREAK}[A-Za-z0-9+/]+={{0,2}})?"
)
LAYOUT = re.compile(r"\\+[rn]|[\s>=]")
#: How often a key file may have been encoded as a whole.
MAX_NESTING = 3
HEX_ANY = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){32,}(?![0-9A-Fa-f])")
TOKEN = re.compile(r"(?<![A-Za-z0-9_.-])(e[A-Za-z0-9_-]{9,})\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]*)(?![A-Za-z0-9_-])")

#: A text that matches none of these holds nothing that the patterns above find.
WORTH_READING = (
    r"AKIA[A-Z0-9]{14}|[0-9a-f]{16}|[A-Za-z0-9+/_-]{40}|[0-9A-Fa-f]{64}"
    r"|e[A-Za-z0-9_-]{9,}\.[A-Za-z0-9_-]+\."
    r"""|(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
)

SEQUENCE, INTEGER, OCTETS, OBJECT_ID = 0x30, 0x02, 0x04, 0x06


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of each element in a DER body, or None if a length does not fit."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 0x80:
            more = size & 0x7F
            if not 1 <= more <= 4 or at + more > len(data):
                return None
            size = int.from_bytes(data[at : at + more], "big")
            at += more
        if at + size > len(data):
            return None
        items.append((tag, data[at : at + size]))
        at += size
    return items


def is_der_private_key(data: bytes) -> bool:
    """PKCS#1, SEC 1, PKCS#8 or encrypted PKCS#8, with all nested lengths exact."""
    outer = der_items(data)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    parts = der_items(outer[0][1])
    if not parts or len(parts) < 2:
        return False
    tags = [tag for tag, _ in parts]
    named = lambda part: part[0] == SEQUENCE and bool(inner := der_items(part[1])) and inner[0][0] == OBJECT_ID
    if tags[0] == INTEGER and len(tags) >= 9 and set(tags[:9]) == {INTEGER}:
        return True
    if tags[:2] == [INTEGER, OCTETS]:
        return parts[0][1] == b"\x01" and len(parts[1][1]) >= 16
    if tags[:3] == [INTEGER, SEQUENCE, OCTETS]:
        return named(parts[1])
    return tags == [SEQUENCE, OCTETS] and named(parts[0])


def is_openssh_private_key(data: bytes) -> bool:
    """The OpenSSH container: magic text, then length-prefixed fields up to the private part."""
    magic = b"openssh-key-v1\0"
    if not data.startswith(magic):
        return False
    at = len(magic)
    for field in ("cipher", "kdf", "kdf options", "count", "public", "private"):
        if at + 4 > len(data):
            return False
        at += 4 + (0 if field == "count" else int.from_bytes(data[at : at + 4], "big"))
    return at <= len(data)


def decoded(candidate: str) -> bytes | None:
    """Bytes of base64 text in either alphabet, with or without padding and breaks between lines."""
    packed = LAYOUT.sub("", candidate).replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(packed + "=" * (-len(packed) % 4), validate=True)
    except binascii.Error:
        return None


def holds_private_key(data: bytes | None, nesting: int = MAX_NESTING) -> bool:
    """Whether ``data`` is a private key, or text that holds an encoded one."""
    if data is None:
        return False
    if is_der_private_key(data) or is_openssh_private_key(data):
        return True
    return nesting > 0 and data.isascii() and bool(encoded_keys(data.decode("ascii"), nesting - 1))


def encoded_keys(text: str, nesting: int = MAX_NESTING) -> set[tuple[int, int]]:
    """Start and end of every base64 text that decodes to a private key."""
    spans = {span for m in ENCODED.finditer(text) for span in (m.span(), m.span(1))}
    return {(start, end) for start, end in spans if holds_private_key(decoded(text[start:end]), nesting)}


def json_object(part: str) -> dict | None:
    try:
        value = json.loads(decoded(part) or b"")
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def is_signed_token(header: str, payload: str) -> bool:
    """Header and payload are JSON objects, and the header names its algorithm."""
    head = json_object(header)
    return head is not None and isinstance(head.get("alg"), str) and json_object(payload) is not None


def find_secrets(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every secret, by start and then by the order of KINDS."""
    found = [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    keys = encoded_keys(text)
    keys |= {(m.start(), m.end()) for m in HEX_ANY.finditer(text) if holds_private_key(bytes.fromhex(m[0]))}
    found += [(start, "key", end) for start, end in keys]
    found += [(m.start(), "signed", m.end()) for m in TOKEN.finditer(text) if is_signed_token(m[1], m[2])]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[1]), x[2]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1)
        worth = pc.match_substring_regex(texts, WORTH_READING).to_pylist()
        spans = [find_secrets(texts[i].as_py()) if w else [] for i, w in enumerate(worth)]
        rows = [[{"kind": k, "start": a, "end": b} for a, k, b in found] for found in spans]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["id", "secrets"])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id`` and ``secrets``, an array of (kind, start, end).

    Rows keep their number, repeated or not; other columns are ignored. Texts are
    read whole, one Arrow batch at a time, without a shuffle.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(_scan, f"id {kind}, secrets array<struct<kind:string,start:int,end:int>>")


def secret_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the pattern spans, and all spans."""
    found = scan_secrets(spark.read.parquet(f"{base_dir}/documents.parquet"))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select(
        F.col("id").alias("doc_id"),
        *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(listed(of("assign", "access", "hex")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        F.size(of("key")).cast("long").alias("n_key"),
        F.size(of("signed")).cast("long").alias("n_signed"),
    )
