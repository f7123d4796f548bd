"""Mixes sources to target weights in fixed-length blocks of words.

Each source's documents are laid end to end and cut into blocks of equal length. Every output shard draws its own
multinomial counts of blocks per source; a source's running number of slots is mapped through a pseudorandom permutation of
its block numbers, and the blocks are joined by number. Only sizes and block numbers move, never the texts. A document may
lie in several blocks and a block may hold several documents, so a mix takes parts of documents.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcast.llm.joins import free_names
from revcast.llm.text import slices, word_bounds
from revcast.sources.tables import workspace, write_table

BLOCK_WORDS = 64
LEAST_BLOCKS = 64
SHARD_SLOTS = 1 << 16
SEED = 20

# Groups of documents within a source whose sizes are summed side by side.
_STRETCHES = 4096


@dataclasses.dataclass(frozen=True)
class Source:
    """One source of the mix: its size, its target and the length of its blocks, all in words, and its number of slots."""

    name: str | None
    size: int
    target: float
    block_words: int
    slots: int

    @property
    def blocks(self) -> int:
        return -(-self.size // self.block_words)


def source_targets(
    sizes: dict[str | None, int], weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in order of code point, null last, have the given weights in turn and share ``share`` times all words by
    them. No target exceeds ``most`` times its source's size; what is above goes to the others by weight.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[at % len(weights)] for at, name in enumerate(names)}
    left, open_names, targets = share * sum(sizes.values()), set(names), {}
    while open_names:
        unit = left / sum(weight[name] for name in open_names)
        full = [name for name in names if name in open_names and unit * weight[name] > most * sizes[name]]
        for name in full or sorted(open_names, key=names.index):
            targets[name] = float(most * sizes[name] if full else unit * weight[name])
            open_names.remove(name)
            left -= targets[name]
    return targets


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: int = 2,
    block_words: int = BLOCK_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """What the mix takes of each row of ``documents``.

    Columns: ``doc_id``, ``version`` (a hash of the text), ``size`` in words, ``source_size``, ``target`` (both of its
    source), ``taken`` (words, repeats counted) and ``parts``, an array of ``from`` (word), ``words`` and ``times`` in
    order. Rows without words take part with size 0. Sources are the categories of the mix, of which the driver
    holds one number each. The same documents give the same mix, however they are partitioned.
    """
    spark = documents.sparkSession
    folder = workspace(spark, "mix")
    sized = write_table(
        documents.select("doc_id", "source", F.xxhash64("text").alias("version"), "text").mapInArrow(
            _sizes, "doc_id long, source string, version long, size long"
        ),
        f"{folder}/sizes",
    )
    sizes = {row["source"]: row["size"] for row in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, weights, share, most)
    sources = []
    for name, size in sizes.items():
        # A small source is cut into shorter blocks, so that whole blocks come near its target too.
        length = min(block_words, max(1, size // LEAST_BLOCKS))
        slots = min(round(targets[name] / length), most * -(-size // length))
        sources.append(Source(name, size, targets[name], length, slots))
    totals = _small_table(
        spark,
        [(number, *dataclasses.astuple(source)[:4]) for number, source in enumerate(sources)],
        {"number": pa.int32(), "name": pa.string(), "source_size": pa.int64(), "target": pa.float64(), "block_words": pa.int64()},
    )
    placed = write_table(_placed(sized, totals), f"{folder}/places")

    length = F.col("block_words")
    first, last = F.floor(F.col("start") / length), F.floor((F.col("start") + F.col("size") - 1) / length)
    pieces = (
        placed.where("size > 0")
        .select("number", "start", "size", "block_words", F.explode(F.sequence(first, last)).alias("block"))
        .withColumn("from", F.greatest(F.lit(0), F.col("block") * length - F.col("start")))
        .withColumn("to", F.least("size", (F.col("block") + 1) * length - F.col("start")))
    )
    times = _slots(spark, sources, seed).groupBy("number", "block").agg(F.count("*").alias("times"))
    # Drawn slots grow with the documents, but Spark takes them for few and would send them to every task.
    parts = pieces.join(times.hint("merge"), ["number", "block"]).groupBy("number", "start").agg(
        F.sum(F.col("times") * (F.col("to") - F.col("from"))).alias("taken"),
        F.array_sort(
            F.collect_list(F.struct("from", (F.col("to") - F.col("from")).alias("words"), "times"))
        ).alias("parts"),
    )
    taken = placed.where("size > 0").join(parts, ["number", "start"], "left")
    columns = ["doc_id", "version", "size", "source_size", "target", "taken", "parts"]
    nothing = placed.where("size = 0").withColumn("taken", F.lit(0)).withColumn("parts", F.lit(None))
    return taken.select(columns).unionByName(nothing.select(columns)).fillna(0, ["taken"])


def _small_table(spark, rows: list[tuple], types: dict[str, pa.DataType]) -> DataFrame:
    """The rows as a table. Spark reads Arrow data itself; for Python rows every executor would keep more Python workers."""
    columns = zip(*rows) if rows else [()] * len(types)
    return spark.createDataFrame(pa.table([pa.array(v, t) for v, t in zip(columns, types.values())], names=[*types]))


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [np.diff(word_bounds(data, bounds)[2]) for _, data, bounds in slices(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *counts]), pa.int64())],
            ["doc_id", "source", "version", "size"],
        )


def _placed(sized: DataFrame, totals: DataFrame) -> DataFrame:
    """Each document's first word in its source, laid out stretch by stretch and by id within a stretch.

    Only one stretch of a source is ever sorted in one task; the stretches' own places come from their sums.
    """
    rows = sized.join(totals, sized["source"].eqNullSafe(totals["name"])).withColumn(
        "stretch", F.pmod(F.xxhash64("doc_id", "version"), F.lit(_STRETCHES))
    )
    before = Window.partitionBy("number").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = rows.groupBy("number", "stretch").agg(F.sum("size").alias("words"))
    stretches = stretches.select("number", "stretch", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base"))
    inside = Window.partitionBy("number", "stretch").orderBy("doc_id", "version", "size")
    running = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    return rows.withColumn("running", running).join(stretches, ["number", "stretch"]).select(
        "doc_id", "version", "number", "size", "source_size", "target", "block_words", (F.col("base") + F.col("running")).alias("start")
    )


def _slots(spark, sources: list[Source], seed: int) -> DataFrame:
    """``number`` of the source and ``block`` for every slot of the mix.

    A draw past a source's number of slots is cut, and what a source still lacks after the last draw fills a closing
    shard, so that every source has exactly its slots.
    """
    slots = np.array([source.slots for source in sources], dtype=np.int64)
    total = int(slots.sum())
    if not total:
        return spark.createDataFrame([], "number int, block long")
    shards = -(-total // SHARD_SLOTS)
    draws = spark.range(shards).mapInPandas(_Draws(slots, seed), "shard long, number int, drawn long")
    running = Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)
    ends = draws.withColumn("end", F.sum("drawn").over(running)).withColumn("begin", F.col("end") - F.col("drawn"))
    quota = _small_table(
        spark,
        [(n, s.slots, s.blocks) for n, s in enumerate(sources)],
        {"number": pa.int32(), "slots": pa.int64(), "blocks": pa.int64()},
    )
    closing = F.when(F.col("shard") == shards - 1, F.col("slots")).otherwise(F.least("end", "slots"))
    spans = ends.join(quota, "number").select("shard", "number", "blocks", "begin", closing.alias("end"))
    return spans.where("begin < end").repartition("shard", "number").mapInPandas(_Blocks(seed), "number int, block long")


class _Draws:
    """Draws each output shard's multinomial counts per source."""

    def __init__(self, slots: np.ndarray, seed: int):
        self.slots, self.seed = slots, seed

    def __call__(self, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = int(self.slots.sum())
        for frame in frames:
            for shard in frame["id"]:
                size = min(SHARD_SLOTS, total - int(shard) * SHARD_SLOTS)
                drawn = np.random.default_rng([self.seed, int(shard)]).multinomial(size, self.slots / total)
                yield pd.DataFrame({"shard": shard, "number": np.arange(len(drawn), dtype=np.int32), "drawn": drawn})


class _Blocks:
    """Maps a shard's slots to block numbers through their source's permutation."""

    def __init__(self, seed: int):
        self.seed = seed

    def __call__(self, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for span in frame.itertuples():
                for begin in range(span.begin, span.end, SHARD_SLOTS):
                    slots = np.arange(begin, min(span.end, begin + SHARD_SLOTS), dtype=np.int64)
                    blocks = permuted(slots % span.blocks, span.blocks, self.seed * 1000003 + span.number)
                    yield pd.DataFrame({"number": np.int32(span.number), "block": blocks})


def permuted(numbers: np.ndarray, size: int, seed: int) -> np.ndarray:
    """The places of ``numbers`` in a pseudorandom permutation of ``range(size)``.

    A four-round Feistel network permutes the next power of four; a number that leaves the range goes through again.
    """
    half = max(1, (int(size - 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = np.random.default_rng(seed).integers(1 << 63, size=4, dtype=np.uint64)
    out = numbers.astype(np.uint64)
    todo = np.ones(len(out), dtype=bool)
    while todo.any():
        left, right = out[todo] >> shift, out[todo] & mask
        for key in keys:
            turned = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((turned ^ (turned >> np.uint64(29))) >> np.uint64(17) & mask)
        out[todo] = (left << shift) | right
        todo = out >= np.uint64(size)
    return out.astype(np.int64)


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The documents of which the mix takes something, with all their columns.

    ``text`` holds the words taken with the white space after them, each part as often as it is taken, and ``n_chars`` its
    length where there is such a column. Rows that repeat an id and text all get the parts of the same one of them.
    """
    identity, version, parts = free_names(documents, "identity", "version", "parts")
    keys = {identity: F.coalesce("doc_id", F.lit((1 << 63) - 1)), version: F.xxhash64("text")}
    taken_parts = (
        mix_sources(documents, **options)
        .where("taken > 0")
        .groupBy(keys[identity].alias(identity), F.col("version").alias(version))
        .agg(F.min("parts").alias(parts))
    )
    # The last word of a text is followed by a line break, as it may be taken again.
    words = F.regexp_extract_all(F.concat("text", F.lit("\n")), F.lit("[^\\x20\\x09-\\x0D]+[\\x20\\x09-\\x0D]+"), F.lit(0))

    def taken(found):  # a lambda's variable, so that a text is split once and not for each of its parts
        def repeated(part):
            start, count, times = (part[name].cast("int") for name in ("from", "words", "times"))
            return F.flatten(F.array_repeat(F.slice(found, start + 1, count), times))

        return F.array_join(F.flatten(F.transform(parts, repeated)), "")

    text = F.rtrim(F.get(F.transform(F.array(words), taken), F.lit(0)), F.lit(" \t\n\x0b\x0c\r"))
    joined = documents.withColumns(keys).join(taken_parts, [identity, version])
    out = joined.withColumn("text", text).select(*documents.columns)
    return out.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in documents.columns else out
