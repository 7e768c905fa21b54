"""Secrets in texts: patterns, and encoded keys and tokens confirmed by their structure.

Pattern kinds, each matched from left to right without overlaps:
- assign: a name like `password` or `api_key`, a colon or equals sign, and a value of 8 characters or more;
- access: access key ids, `AKIA` and capitals or digits, 16 characters or more;
- hex: 32 or more lower-case hex digits.

Structural kinds are decoded before they are reported:
- token: a signed web token whose header decodes to JSON that names an algorithm, and whose payload to JSON;
- key: base64 or hex text, bare or in a PEM block, that decodes to a key: nested DER fields whose lengths
  fill each other exactly and start with a version number, or the length-prefixed fields of an OpenSSH key.

Positions count characters, ends are exclusive. Odd input: null and empty texts have no secrets; very long
texts are searched whole; repeated rows give repeated results; other columns are carried along untouched.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.words import slices, text_bytes
from tidepool.sources.tables import read_table

KINDS = ("assign", "access", "hex", "token", "key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_DOTTED = re.compile(r"(?<![A-Za-z0-9_.-])[A-Za-z0-9_.-]{8,}")
_PEM = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+)-----END [A-Z ]*PRIVATE KEY-----")
_ENCODED = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
#: Every match of these kinds holds an unbroken run of so many bytes.
_LONG_RUN = 32
_NAMES = ("passw", "secret", "token", "api")


def _der_fills(data: bytes, begin: int, end: int) -> list[int] | None:
    """Tags of the DER fields between two places, if they and all fields within fill it exactly."""
    tags, ends = [], [end]  # the ends of the fields that the current place lies in
    while ends:
        if begin == ends[-1]:
            ends.pop()
            continue
        if begin + 2 > ends[-1]:
            return None
        tag, size, begin = data[begin], data[begin + 1], begin + 2
        if size & 0x80:
            count = size & 0x7F
            if not 1 <= count <= 4 or begin + count > ends[-1]:
                return None
            size, begin = int.from_bytes(data[begin : begin + count], "big"), begin + count
        if begin + size > ends[-1]:
            return None
        if len(ends) == 1:
            tags.append(tag)
        if tag & 0x20:
            ends.append(begin + size)
        else:
            begin += size
    return tags


def is_key(data: bytes) -> bool:
    """Whether bytes are an encoded private key."""
    magic = b"openssh-key-v1\0"
    if data.startswith(magic):
        at = len(magic)
        for _ in range(3):  # cipher, key derivation and its options
            if at + 4 > len(data):
                return False
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return at + 4 < len(data)
    if len(data) < 24 or data[0] != 0x30 or _der_fills(data, 0, len(data)) != [0x30]:
        return False
    inside = 2 + (data[1] & 0x7F if data[1] & 0x80 else 0)
    return data[inside : inside + 2] == b"\x02\x01" and data[inside + 2] <= 3 and len(_der_fills(data, inside, len(data)) or ()) >= 3


def _decoded(text: str) -> bytes:
    text = "".join(text.split())
    try:
        if len(text) % 2 == 0 and re.fullmatch(r"[0-9a-fA-F]+", text):
            return binascii.unhexlify(text)
        bare = text.rstrip("=").replace("-", "+").replace("_", "/")
        return base64.b64decode(bare + "=" * (-len(bare) % 4))
    except (binascii.Error, ValueError):
        return b""


def _is_token(text: str) -> bool:
    try:
        header, payload = (json.loads(_decoded(part)) for part in text.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and "alg" in header and isinstance(payload, dict)


def _tokens(text: str) -> Iterator[tuple[int, int]]:
    """Places of signed tokens: three parts joined by dots, the first with the start of encoded JSON in it."""
    for run in _DOTTED.finditer(text):
        parts = run[0].split(".")
        at, skip = run.start(), 0
        for number, part in enumerate(parts):
            header = part.find("eyJ")
            if skip:
                skip -= 1
            elif header >= 0 and number + 2 < len(parts) and _is_token(part[header:] + "." + parts[number + 1]):
                yield at + header, at + sum(map(len, parts[number : number + 3])) + 2
                skip = 2
            at += len(part) + 1


def find_secrets(text: str | None, long_runs: bool = True) -> list[tuple[int, int, int]]:
    """Sorted (start, place of the kind in KINDS, end). long_runs: whether the text has a run of 32 bytes."""
    if not text:
        return []
    found, folded = [], text.lower()
    if any(name in folded for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    if long_runs:
        found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
        found += [(start, 3, end) for start, end in _tokens(text)] if "eyJ" in text else []
        found += [(m.start(), 4, m.end()) for m in _ENCODED.finditer(text) if is_key(_decoded(m[0]))]
    if "PRIVATE KEY-----" in text:
        blocks = [(m.start(), 4, m.end()) for m in _PEM.finditer(text) if is_key(_decoded(m[1]))]
        found = [x for x in found if x[1] != 4 or not any(b[0] <= x[0] < b[2] for b in blocks)] + blocks
    return sorted(found)


def _long_runs(texts: pa.Array) -> np.ndarray:
    """Which texts may hold a run of 32 bytes above the space character."""
    content, bounds = text_bytes(texts)
    edges = np.concatenate([[-1], np.flatnonzero(content <= 32), [len(content)]])
    run = np.flatnonzero(np.diff(edges) > _LONG_RUN)
    change = np.zeros(len(texts) + 1, dtype=np.int64)
    np.add.at(change, np.maximum(np.searchsorted(bounds, edges[run] + 1, "right") - 1, 0).clip(max=len(texts)), 1)
    np.add.at(change, np.searchsorted(bounds, edges[run + 1], "left").clip(max=len(texts)), -1)
    return np.cumsum(change)[:-1] > 0


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = []
        for texts in slices(batch.column("doc").field("text")):
            for text, long_runs in zip(texts.to_pylist(), _long_runs(texts)):
                spans.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in find_secrets(text, bool(long_runs))])
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(spans, kind)], names=["doc", "secrets"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Rows (doc, secrets): the document's row as it was, and its secrets as (kind, start, end) in order."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(_scan, f"doc {kind}, secrets array<struct<kind:string,start:long,end:long>>")


def secrets_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts, all spans, and a hash of the spans of the pattern kinds."""
    found = scan_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda x: x["kind"].isin(*KINDS[:3]))
    return found.select(
        "doc.doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
