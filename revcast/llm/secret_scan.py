"""Finds credentials in text: by their form, and by how little a compressor can make of them.

Strings near a sensitive word are compressed with zstandard, primed with common identifiers and the surrounding text.
Names and prose recur there and cost few bytes; a string that costs most of its own length is new to its surroundings
and reported. Keys are often given twice, so a string that only its own copies explain is reported as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

KINDS = ("assign", "access", "hex", "novel")
MIN_NOVELTY = 0.5
#: For strings that recur, without their copies: names recur too, but are partly made of known words.
MIN_REPEATED_NOVELTY = 0.8
CONTEXT_CHARS = 40
SURROUNDING_CHARS = 2000
MIN_CHARS = 16

_WORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")

_SENSITIVE = ("secret", "token", "passw", "apikey", "api_key", "api-key", "access_key", "private", "credential", "bearer", "auth")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
_PADDING = re.compile("=+")
#: Words that code puts together into names; the compressor knows them beforehand.
_IDENTIFIERS = (
    "access account address api app application array async auth authorization await base64 boolean buffer bytes callback "
    "certificate class client config connection const content context cookie credential data database default delete "
    "description document element encoding endpoint environment error event example export expires false file filter "
    "format function get handler hash header host http https id import index input instance integer interface item json "
    "key length list local login manager message method model module name null number object option output package "
    "parameter parse password path placeholder port private process property public query read request response result "
    "return schema secret server service session setting signature size source static status string system table target "
    "test text timeout timestamp token true type undefined update url user username utf-8 value variable version write"
).encode()


def secret_spans(text: str, min_novelty: float = MIN_NOVELTY) -> list[tuple[int, int, int]]:
    """``(start, end, kind)`` of every secret in order, in code points with the end exclusive; kinds as in ``KINDS``."""
    folded = text.lower()
    found = []
    if any(word in folded for word in _WORDS):
        found += [(*match.span(), 0) for match in _ASSIGN.finditer(text) if len(match[2]) >= 12]
    if "AKIA" in text:
        found += [(*match.span(), 1) for match in _ACCESS.finditer(text) if len(match[0]) >= 18]
    found += [(*match.span(), 2) for match in _HEX.finditer(text)]
    if any(word in folded for word in _SENSITIVE):
        taken = sorted(found)
        found += [
            (start, end, 3)
            for start, end in _sensitive_strings(text)
            if not any(start < other_end and other_start < end for other_start, other_end, _ in taken)
            and (
                novelty(text, start, end) >= min_novelty
                or novelty(text, start, end, copies=False) >= max(min_novelty, MIN_REPEATED_NOVELTY)
            )
        ]
    return sorted(found, key=lambda span: (span[0], span[2]))


def novelty(text: str, start: int, end: int, copies: bool = True) -> float:
    """Compressed bytes that a string adds to its surroundings, with or without its own copies, per byte of the string."""
    reach = SURROUNDING_CHARS + end - start  # so that no copy is cut in two where the surroundings end
    before, after = text[max(0, start - reach) : start], text[end : end + reach]
    for part in (text[start:end], *_PADDING.split(text[start:end])):
        if not copies and len(part) >= MIN_CHARS:
            before, after = (side.replace(part, " " * len(part)) for side in (before, after))
    around = before[-SURROUNDING_CHARS:] + after[:SURROUNDING_CHARS]
    primed = zstandard.ZstdCompressionDict(_IDENTIFIERS + around.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(dict_data=primed, write_content_size=False, write_dict_id=False)
    added = text[start:end].encode()
    return (len(compressor.compress(added)) - len(compressor.compress(b""))) / len(added)


def _sensitive_strings(text: str) -> Iterator[tuple[int, int]]:
    for match in _CANDIDATE.finditer(text):
        before = text[max(0, match.start() - CONTEXT_CHARS) : match.start()].lower()
        if any(word in before for word in _SENSITIVE):
            yield match.span()


def scanned_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_spans`` and ``spans`` for every row of ``documents``.

    Spans are ``kind:start:end`` joined by commas, ``base_spans`` those found by form alone. A null text has none.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _scan, "doc_id long, n_assign long, n_access long, n_hex long, base_spans string, spans string"
    )


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [secret_spans(text.as_py() or "") for text in batch.column("text")]
        counts = [pa.array([sum(kind == wanted for *_, kind in spans) for spans in found], pa.int64()) for wanted in range(3)]
        written = [
            pa.array(
                [",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in spans if kind < kinds) for spans in found],
                pa.string(),
            )
            for kinds in (3, 4)
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *counts, *written], ["doc_id", "n_assign", "n_access", "n_hex", "base_spans", "spans"]
        )
