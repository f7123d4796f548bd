"""What the conversation operators share: the order of turns, and digests of texts too long for one row."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def turn_order() -> Window:
    """Turns of a conversation by number, nulls first; turns of the same number by role and text."""
    return Window.partitionBy("conv_id").orderBy("turn", "role", "text")


def turn_positions(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role``, ``text`` and ``position``, counted from 1, of every turn that has a ``conv_id``."""
    named = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text")
    return named.withColumn("position", F.row_number().over(turn_order()))


def portions(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that the Python values made from one of them stay few."""
    for batch in batches:
        for begin in range(0, batch.num_rows, rows):
            yield batch.slice(begin, rows)


def joined_digests(parts: DataFrame, key: str, order: Column, part: Column, separator: str) -> DataFrame:
    """``key`` and ``sha256``, the lowercase digest of its parts joined in ``order``, for every value of ``key``.

    The parts stream by in order, so a joined text may be longer than any row or memory could hold.
    """
    ordered = parts.select(F.col(key).alias("key"), order.alias("order"), part.alias("part")).where("key is not null")
    named = ordered.repartition("key").sortWithinPartitions("key", "order").drop("order")
    key_type = named.schema["key"].dataType.simpleString()
    digests = named.mapInArrow(_Digests(separator), f"key {key_type}, sha256 string")
    return digests.select(F.col("key").alias(key), "sha256")


class _Digests:
    def __init__(self, separator: str):
        self.separator = separator.encode()

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, kind = None, None, None
        for batch in batches:
            finished, kind = [], batch.schema.field("key").type
            for key, part in zip(batch.column("key").to_pylist(), batch.column("part")):
                if key != current:
                    if digest:
                        finished.append((current, digest.hexdigest()))
                    current, digest = key, hashlib.sha256()
                else:
                    digest.update(self.separator)
                digest.update((part.as_py() or "").encode())
            yield self._rows(finished, kind)
        if digest:
            yield self._rows([(current, digest.hexdigest())], kind)

    @staticmethod
    def _rows(found: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([key for key, _ in found], kind), pa.array([digest for _, digest in found], pa.string())],
            ["key", "sha256"],
        )
