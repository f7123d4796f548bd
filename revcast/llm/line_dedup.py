"""Removes lines that repeat across documents, keeping each in the document with the smallest id.

Digests of all lines are range-partitioned and sorted by digest, document and position, and one pass over each range
finds the first document of every line. Only digests move; the texts stay where they are until the keep bitmaps, a
few bytes per document, are joined to them. A line that a large share of the documents hold simply spans several ranges.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcast.llm.text import WHITE_SPACE
from revcast.sources.tables import workspace, write_table

MIN_LINE_CHARS = 10

_NO_ID = (1 << 63) - 1
_DROPPED, _OPENING, _CLOSING = 0, 1, 2


def keep_bitmaps(documents: DataFrame, min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """One row per document that loses lines: ``document``, ``version`` and ``bitmap``.

    A line's key is the line without white space at its ends and with A-Z lower-cased; keys under ``min_chars`` code
    points are never removed. ``bitmap`` is the zlib-compressed bit string with a 1 for each line that stays; lines
    beyond its end stay too. ``document`` is the id (the largest possible one for null ids, which count as one
    document) and ``version`` a hash of the text, so that rows sharing an id but not a text keep bitmaps of their own.
    """
    keys = _identified(documents).mapInArrow(
        _LineKeys(min_chars), "key binary, document long, version long, line int"
    )
    ranges = keys.repartitionByRange("key", "document", "line").sortWithinPartitions("key", "document", "line")
    found = write_table(
        ranges.mapInArrow(_first_documents, "key binary, document long, version long, line int, kind int"),
        workspace(documents.sparkSession, "line-ranges"),
    )
    # A line that began in an earlier range has its first document there.
    begun = found.where(F.col("kind") == _CLOSING).groupBy("key").agg(F.min("document").alias("first"))
    late = found.where(F.col("kind") == _OPENING).join(begun, "key").where("document > first")
    dropped = found.where(F.col("kind") == _DROPPED).select("document", "version", "line").unionByName(
        late.select("document", "version", "line")
    )
    return dropped.groupBy("document", "version").agg(_bitmap(F.collect_set("line")).alias("bitmap"))


def without_repeats(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``doc_id``, ``n_lines`` before dropping, ``n_dropped`` and ``kept_text`` for every row of ``documents``.

    A null or empty text is one empty line. Rows that repeat an id and text lose the same lines.
    """
    texts = _identified(documents, "doc_id")
    return texts.join(bitmaps, ["document", "version"], "left").select("doc_id", "text", "bitmap").mapInArrow(
        _kept_lines, "doc_id long, n_lines long, n_dropped long, kept_text string"
    )


def deduplicated_lines(documents: DataFrame, min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """Every document's text without the lines that a document of smaller id holds."""
    return without_repeats(documents, keep_bitmaps(documents, min_chars))


def _identified(documents: DataFrame, *also: str) -> DataFrame:
    return documents.select(
        *also,
        F.coalesce("doc_id", F.lit(_NO_ID)).alias("document"),
        F.xxhash64("text").alias("version"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


class _LineKeys:
    """Turns documents into one row per line that is long enough."""

    def __init__(self, min_chars: int):
        self.min_chars = min_chars

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents, versions, texts = (batch.column(name) for name in ("document", "version", "text"))
            keys, rows, lines = [], [], []
            for row, text in enumerate(texts.cast(pa.large_string()).cast(pa.large_binary())):
                for line, content in enumerate(text.as_py().split(b"\n")):
                    key = content.strip(WHITE_SPACE).lower()
                    if len(key) >= self.min_chars and (key.isascii() or len(key.decode()) >= self.min_chars):
                        keys.append(xxhash.xxh3_128_digest(key))
                        rows.append(row)
                        lines.append(line)
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), documents.take(at), versions.take(at), pa.array(lines, pa.int32())],
                ["key", "document", "version", "line"],
            )


def _first_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Streams one sorted range and reports the lines that are not in their first document.

    Whether the range's very first key began in an earlier range is not known here. The lines of its first document
    are reported as opening, and the range's last key with its first document as closing, to be compared later.
    """
    opening = last = None
    first = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.frombuffer(b"".join(batch.column("key").to_pylist()), dtype=">u8").reshape(-1, 2)
        documents = batch.column("document").to_numpy()
        if opening is None:
            opening = tuple(keys[0])
        new = np.empty(len(keys), dtype=bool)
        new[0] = tuple(keys[0]) != last
        new[1:] = (keys[1:] != keys[:-1]).any(axis=1)
        runs = np.cumsum(new)
        firsts = np.concatenate([[first], documents[new]])
        holder = firsts[runs]
        last, first = tuple(keys[-1]), holder[-1]
        opens = (keys == np.array(opening, dtype=">u8")).all(axis=1) & (documents == holder)
        kinds = np.where(opens, _OPENING, _DROPPED).astype(np.int32)
        chosen = np.flatnonzero(opens | (documents != holder))
        yield pa.RecordBatch.from_arrays(
            [batch.column(name).take(pa.array(chosen)) for name in ("key", "document", "version", "line")]
            + [pa.array(kinds[chosen])],
            ["key", "document", "version", "line", "kind"],
        )
    if last is not None:
        row = [[np.array(last, dtype=">u8").tobytes()], [int(first)], [0], [0], [_CLOSING]]
        types = [pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(value, kind) for value, kind in zip(row, types)], ["key", "document", "version", "line", "kind"]
        )


@F.pandas_udf(T.BinaryType())
def _bitmap(lines: pd.Series) -> pd.Series:
    def packed(dropped) -> bytes:
        keep = np.ones((int(max(dropped)) // 8 + 1) * 8, dtype=bool)  # whole bytes, so that nothing is padded
        keep[dropped] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return lines.map(packed)


def _kept_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals, dropped, kept = [], [], []
        for text, bitmap in zip(batch.column("text"), batch.column("bitmap").to_pylist()):
            lines = text.as_py().split("\n")
            totals.append(len(lines))
            if bitmap is not None:
                keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), dtype=np.uint8))[: len(lines)]
                lines = [line for at, line in enumerate(lines) if at >= len(keep) or keep[at]]
            dropped.append(totals[-1] - len(lines))
            kept.append("\n".join(lines))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.string())],
            ["doc_id", "n_lines", "n_dropped", "kept_text"],
        )
