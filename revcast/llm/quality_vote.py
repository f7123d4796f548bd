"""Scores text quality by the labels of the most similar documents in a latent-semantic space.

Each text becomes a histogram of its words, of runs of three character classes and of word repetitions, weighted by rarity
and projected on the leading singular vectors of a labelled sample. The sample's vectors are small enough for every worker,
which computes all cosines of its documents with them in blocks and lets the nearest vote, weighted by similarity.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcast.llm.text import lower_ascii, slices, word_bounds, word_hashes

SAMPLE_ROWS = 4000
DIMENSIONS = 64
NEIGHBOURS = 15

_SHAPES = 4096
_WORDS = 8192
_TERMS = _SHAPES + _WORDS
_BLOCK_ROWS = 256
_SLICE_BYTES = 1 << 18

# Letters and digits fall into classes; every other ASCII character is a class of its own.
_CLASS = np.arange(256, dtype=np.int64)
_CLASS[ord("a") : ord("z") + 1] = 0
_CLASS[ord("A") : ord("Z") + 1] = 1
_CLASS[ord("0") : ord("9") + 1] = 2
_CLASS[128:] = 0


@dataclasses.dataclass(frozen=True)
class QualityModel:
    """Term weights, projection, and the labelled sample's unit vectors and labels."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int = NEIGHBOURS

    def scores(self, histograms: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest sample documents, weighted by cosine.

        A text without words is like none of them and scores 0. Without any labels every text scores 0.5.
        """
        if not len(self.labels):
            return np.full(len(histograms), 0.5)
        vectors = _units(_weighted(histograms, self.weights) @ self.projection)
        out = np.zeros(len(vectors))
        count = min(self.neighbours, len(self.labels))
        for begin in range(0, len(vectors), _BLOCK_ROWS):
            cosines = vectors[begin : begin + _BLOCK_ROWS] @ self.vectors.T
            nearest = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
            votes = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0).astype(np.float64) ** 8
            out[begin : begin + len(cosines)] = (votes * self.labels[nearest]).sum(axis=1) / np.maximum(
                votes.sum(axis=1), 1e-12
            )
        return np.clip(out, 0, 1)


def fit_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fits the model on at most ``sample_rows`` labelled documents, half of them of either label where there are enough.

    ``labels`` has ``doc_id`` and ``quality``; null labels and ids are left out. The sample is chosen by a hash of the
    id, so the same tables give the same model.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("label"))
    order = F.xxhash64("doc_id")
    halves = [known.where(F.col("label") == label).orderBy(order, "doc_id").limit(sample_rows // 2) for label in (0, 1)]
    sample = F.broadcast(halves[0].unionByName(halves[1]))  # of sample_rows rows at most
    rows = (
        documents.select("doc_id", "text")
        .join(sample, "doc_id")
        .select("doc_id", "label", _terms("text").alias("terms"))
        .collect()
    )
    rows = sorted({(row["doc_id"], row["label"], row["terms"]) for row in rows})
    labelled = np.array([label for _, label, _ in rows], dtype=np.float64)
    sample_terms = [np.frombuffer(terms, dtype=np.uint32).reshape(2, -1) for _, _, terms in rows]
    holders = np.zeros(_TERMS, dtype=np.int64)
    for numbers, _ in sample_terms:
        holders[numbers] += 1
    weights = np.log((1 + len(rows)) / (1 + holders)).astype(np.float32) + 1
    projection = _leading_directions(lambda: _blocks(sample_terms, weights), min(DIMENSIONS, max(1, len(rows))))
    vectors = [block @ projection for block in _blocks(sample_terms, weights)]
    return QualityModel(
        weights, projection, _units(np.concatenate([np.zeros((0, projection.shape[1]), np.float32), *vectors])), labelled
    )


def quality_score(documents: DataFrame, model: QualityModel, text: str = "text") -> Column:
    """The quality of a text column, 0 to 1, for use in any expression on ``documents``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        found = [shared.value.scores(histograms) for histograms in _histograms(texts)]
        return pa.array(np.concatenate([np.zeros(0), *found]))

    return score(text)


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _weighted(histograms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Shares of a text's terms, damped so that frequent ones don't outweigh all others, times rarity; done in place.

    Shapes and words count alike, however many terms of either kind a text has.
    """
    np.sqrt(histograms, out=histograms)
    histograms *= weights
    for part in (histograms[:, :_SHAPES], histograms[:, _SHAPES:], histograms):
        part /= np.maximum(np.sqrt(np.einsum("ij,ij->i", part, part)), 1e-9)[:, None]
    return histograms


def _blocks(terms: list[np.ndarray], weights: np.ndarray) -> Iterator[np.ndarray]:
    """The weighted rows of the sample, some at a time: all of them at once would fill the driver's memory."""
    for begin in range(0, len(terms), _BLOCK_ROWS):
        part = terms[begin : begin + _BLOCK_ROWS]
        histograms = np.zeros((len(part), _TERMS), dtype=np.float32)
        for row, (numbers, counts) in zip(histograms, part):
            row[numbers] = counts
        yield _weighted(histograms, weights)


def _leading_directions(blocks: Callable[[], Iterator[np.ndarray]], count: int) -> np.ndarray:
    """The leading right singular vectors of all rows of ``blocks``, by subspace iteration from a fixed start."""
    found = np.random.default_rng(5).standard_normal((_TERMS, count + 8)).astype(np.float32)
    for _ in range(4):
        product = np.zeros_like(found)
        for rows in blocks():
            product += rows.T @ (rows @ found)
        found, _ = np.linalg.qr(product)
    projected = np.concatenate([np.zeros((0, found.shape[1]), np.float32), *(rows @ found for rows in blocks())])
    _, _, turned = np.linalg.svd(projected, full_matrices=False)
    return np.ascontiguousarray((found @ turned.T)[:, :count])


@F.arrow_udf(T.BinaryType())
def _terms(texts: pa.Array) -> pa.Array:
    """Numbers and counts of the terms that a text has, as two rows of unsigned 32-bit integers."""
    out = []
    for histograms in _histograms(texts):
        for counts in histograms:
            terms = np.flatnonzero(counts)
            out.append(np.stack([terms, counts[terms]]).astype(np.uint32).tobytes())
    return pa.array(out, pa.binary())


def _histograms(texts: pa.Array) -> Iterator[np.ndarray]:
    """Term counts of the texts, some texts at a time."""
    for begin in range(0, len(texts), _BLOCK_ROWS):
        for _, data, bounds in slices(texts.slice(begin, _BLOCK_ROWS), _SLICE_BYTES):
            yield _term_counts(data, bounds)


def _term_counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    classes = _CLASS[data]
    terms = [((classes[:-2] * 128 + classes[1:-1]) * 128 + classes[2:]) * 2654435761 % 4093] if len(data) > 2 else []
    rows = [row[:-2]] if len(data) > 2 else []
    starts, ends, first = word_bounds(data, bounds)
    words, holder = word_hashes(lower_ascii(data), starts, ends), np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    repeated = (words[1:] == words[:-1]) & (holder[1:] == holder[:-1])
    terms.append(np.where(repeated, 4093, 4094))
    rows.append(holder[1:])
    terms.append(_SHAPES + (words % np.uint64(_WORDS)).astype(np.int64))
    rows.append(holder)
    counts = np.bincount(np.concatenate(rows) * _TERMS + np.concatenate(terms), minlength=(len(bounds) - 1) * _TERMS)
    return counts.reshape(-1, _TERMS).astype(np.float32)
