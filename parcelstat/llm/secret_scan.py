"""Secrets in texts: passwords and keys by their form, and encoded keys and tokens confirmed by decoding them."""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from parcelstat.llm.wordhash import small_batches
from parcelstat.session import table_path

_ASSIGNED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: What can stand between the characters of an armoured key: marks, white space, and in source code or JSON also escaped
#: line breaks and slashes, and the seams of joined strings.
_BETWEEN = re.compile(r"""-----[A-Z ]+-----|\\+[nrt]|["'][\s+.,\\]*["']|[\s\\]""")
#: Kinds in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "token", "key")
#: A cheap test of whole columns, by kind; only texts that pass are searched one by one.
_HINTS = {
    "assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]""",
    "access": "AKIA[A-Z0-9]{14}",
    "hex": "[0-9a-f]{16}",
    "token": r"eyJ[A-Za-z0-9_-]+\.",
    "key": r"[A-Za-z0-9+/_-]{40}|PRIVATE KEY-----",
}
_SEARCHED = {
    "assign": [re.compile(_ASSIGNED, re.IGNORECASE | re.ASCII)],
    "access": [re.compile("AKIA[A-Z0-9]{14,}")],
    "hex": [re.compile("[0-9a-f]{16,}")],
    "token": [re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]*")],
    # Armoured keys, then whole runs of either base64 alphabet.
    "key": [re.compile(x) for x in ("-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]*-----END [A-Z ]*PRIVATE KEY-----", "[A-Za-z0-9+/]{40,}={0,2}", "[A-Za-z0-9_-]{40,}={0,2}")],
}


def _decoded(text: str) -> bytes:
    """Bytes of hex or of base64 in either alphabet; empty if it is neither."""
    text = _BETWEEN.sub("", text).strip("\"'").rstrip("=")
    if len(text) % 2 == 0 and re.fullmatch("[0-9a-fA-F]+", text):
        return bytes.fromhex(text)
    try:
        return base64.b64decode(text.translate({45: 43, 95: 47}) + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """(tag, content) of a run of DER elements, or None if their lengths don't fill it exactly."""
    out, i = [], 0
    while i < len(data):
        if i + 2 > len(data):
            return None
        tag, size, i = data[i], data[i + 1], i + 2
        if size > 0x80:
            n = size & 0x7F
            size, i = int.from_bytes(data[i : i + n]), i + n
        if size == 0x80 or i + size > len(data):
            return None
        out.append((tag, data[i : i + size]))
        i += size
    return out


def is_private_key(data: bytes) -> bool:
    """Whether these bytes are a private key: an OpenSSH one whose fields fit, or DER whose version is followed by the
    numbers, the algorithm or the octets of a key."""
    if data.startswith(magic := b"openssh-key-v1\0"):
        i = len(magic)
        for _ in range(3):  # cipher, key derivation and its options
            i += 4 + int.from_bytes(data[i : i + 4])
        return i + 4 <= len(data)
    whole = _elements(data)
    parts = _elements(whole[0][1]) if whole and len(whole) == 1 and whole[0][0] == 0x30 else None
    if not parts or len(parts) < 2 or parts[0][0] != 0x02 or parts[0][1] not in (b"\0", b"\1"):
        return False
    if parts[1][0] == 0x30:
        return bool((named := _elements(parts[1][1])) and named[0][0] == 0x06)
    return parts[1][0] == 0x04 or len(parts) >= 6 and all(tag == 0x02 for tag, _ in parts[:6])


def is_signed_token(header: str, payload: str) -> bool:
    """Whether both parts are JSON objects and the header names an algorithm."""
    try:
        first, second = (json.loads(_decoded(x)) for x in (header, payload))
    except (ValueError, RecursionError):
        return False
    return isinstance(first, dict) and "alg" in first and isinstance(second, dict)


def _confirmed(kind: str, m: re.Match) -> bool:
    if kind == "assign":
        return len(m[2]) >= 12
    if kind == "token":
        return is_signed_token(m[1], m[2])
    return kind != "key" or is_private_key(_decoded(m[0]))


def _places(kind: str, text: str) -> list[tuple[int, int]]:
    """Where secrets of a kind are; what overlaps with the find of an earlier pattern is left out."""
    out: list[tuple[int, int]] = []
    for pattern in _SEARCHED[kind]:
        new = [m.span() for m in pattern.finditer(text) if _confirmed(kind, m)]
        out += [(a, b) for a, b in new if not any(a < end and start < b for start, end in out)] if out else new
    return out


def secret_spans(column: pa.Array) -> list[list[tuple[int, int, str]]]:
    """For each text its secrets as (start, end, kind), sorted by start, then in the order of :data:`KINDS`."""
    column = column.fill_null("")
    found: list[list[tuple[int, int, str]]] = [[] for _ in range(len(column))]
    for kind in KINDS:
        for i in pc.indices_nonzero(pc.match_substring_regex(column, _HINTS[kind])).to_pylist():
            found[i] += [(*place, kind) for place in _places(kind, column[i].as_py())]
    return [sorted(x, key=lambda s: (s[0], KINDS.index(s[2]))) for x in found]


def _listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scanned(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, how many secrets of each form it has, base_sha256 over their
    spans, and spans, which adds the confirmed keys and tokens.

    A span is kind:start:end in characters, the end exclusive. Null texts count as empty. Repeated rows stay; further
    columns are ignored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = secret_spans(batch["text"])
            counts = [pa.array([sum(s[2] == kind for s in x) for x in found], pa.int64()) for kind in KINDS[:3]]
            digests = [hashlib.sha256(_listed([s for s in x if s[2] in KINDS[:3]]).encode()).hexdigest() for x in found]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *counts, pa.array(digests, pa.string()), pa.array(map(_listed, found), pa.string())], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def without_secrets(text: str, spans: list[tuple[int, int, str]], mark: str = "[secret]") -> str:
    """The text with every run of overlapping spans replaced by ``mark``."""
    out, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redacted(documents: DataFrame) -> DataFrame:
    """``documents`` (text, n_chars and any others) with a mark in place of each secret and n_chars to match; other
    texts, null ones included, stay as they are."""
    names = documents.columns

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            changed = {i: without_secrets(batch["text"][i].as_py(), spans) for i, spans in enumerate(secret_spans(batch["text"])) if spans}
            if changed:
                texts, sizes = batch["text"].to_pylist(), batch["n_chars"].to_pylist()
                for i, text in changed.items():
                    texts[i], sizes[i] = text, len(text)
                new = {"text": pa.array(texts, batch["text"].type), "n_chars": pa.array(sizes, batch["n_chars"].type)}
                batch = pa.RecordBatch.from_arrays([new.get(c, batch[k]) for k, c in enumerate(names)], schema=batch.schema)
            yield batch

    return documents.mapInArrow(rows, documents.schema)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passwords, access keys, hex keys, encoded private keys and signed tokens in every document, with their places."""
    return scanned(spark.read.parquet(table_path(sf_dir, "documents")))
