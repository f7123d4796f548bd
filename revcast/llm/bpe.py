"""Encodes and decodes text with a given byte-pair vocabulary as a streaming transducer.

How far to its right a merge can depend on the text follows from the merge list alone. The encoder therefore reads a
piece of text through a window: tokens that end further from the window's end than that lookahead cannot change any more
and are emitted. Memory stays constant however long a text or an unbroken piece of it is. The decoder turns token bytes
into text one at a time and holds back only an unfinished character.

The vocabulary is a ``tokenizers`` JSON file of a byte-level BPE model with a word-end suffix.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

KNOWN_WORDS = 1 << 19
DECODED_AT_ONCE = 1 << 16
ROWS_AT_ONCE = 500


def sufficient_lookahead(merges: Iterable[tuple[str, str]], length=len) -> int:
    """Characters to the right of a symbol that can influence what becomes of it, for merges in order of rank.

    A merge of ``left`` and ``right`` happens unless ``right``, or a part at its right edge before it was complete, has
    gone to its own right neighbour by an earlier merge; that merge depends on its right side in the same way. Ranks fall
    along such a chain, so one pass in order of rank finds the longest.
    """
    reach: dict[str, int] = {}  # by left symbol: furthest influence on the merges so far that start with it
    edge: dict[str, int] = {}  # by symbol: furthest influence through parts at its right edge
    furthest = 0
    for left, right in merges:
        span = length(right) + max(reach.get(right, 0), edge.get(right, 0))
        edge.setdefault(left + right, max(reach.get(right, 0), edge.get(right, 0)))
        reach[left] = max(reach.get(left, 0), span)
        furthest = max(furthest, span)
    return furthest


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else the next free one from 256 on."""
    shown = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(256, 512))
    return [chr(byte) if byte in shown else chr(next(free)) for byte in range(256)]


class Vocabulary:
    """Merges, ids and special tokens of one tokenizer file."""

    def __init__(self, content: str):
        settings = json.loads(content)
        model = settings["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = model["vocab"]
        merges = [tuple(merge.split(" ")) if isinstance(merge, str) else tuple(merge) for merge in model["merges"]]
        self.ranks = {(self.ids[left], self.ids[right]): rank for rank, (left, right) in enumerate(merges)}
        self.results = [self.ids[left + right] for left, right in merges]
        self.lookahead = sufficient_lookahead(merges, lambda symbol: len(symbol.removesuffix(self.suffix)))
        self.special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        characters = byte_characters()
        self.inner = [self.ids[character] for character in characters]
        self.final = [self.ids[character + self.suffix] for character in characters]
        self.tokens = {number: token for token, number in [*self.ids.items(), *self.special.items()]}
        self.sizes = {number: len(token.removesuffix(self.suffix)) for number, token in self.tokens.items()}


class Encoder:
    """Text to token ids."""

    # Contractions, runs of letters, single digits, runs of anything else but white space.
    PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"

    # White space for str.split alone.
    SEPARATORS = "\x1c\x1d\x1e\x1f"

    def __init__(self, vocabulary: Vocabulary, window: int | None = None):
        self.vocabulary = vocabulary
        self.window = max(window or 0, vocabulary.lookahead + max(vocabulary.sizes.values()) + 1)
        self.pieces = regex.compile(self.PIECES)
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self.known = _Known(self)

    def encode(self, text: str) -> bytes:
        """The token ids as little-endian unsigned 32-bit integers."""
        parts = self.special.split(text) if self.special else [text]
        out = []
        for at, part in enumerate(parts):
            if at % 2:
                out.append(self.vocabulary.special[part].to_bytes(4, "little"))
            elif part:
                # Each character is lower-cased for itself, a sigma at the end of a word too.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                if any(separator in part for separator in self.SEPARATORS):
                    out.extend(map(self.known.__getitem__, self.pieces.findall(part)))
                else:  # no piece spans white space
                    out.extend(map(self.known.__getitem__, part.split()))
        return b"".join(out)

    def stream(self, piece: bytes) -> Iterator[int]:
        """The ids of one piece, each as soon as nothing further on can change it."""
        begin, inner, sizes = 0, self.vocabulary.inner.__getitem__, self.vocabulary.sizes
        while len(piece) - begin > self.window:
            end = begin
            for token in self.merged([*map(inner, piece[begin : begin + self.window])]):
                if end + sizes[token] > begin + self.window - self.vocabulary.lookahead:
                    break
                yield token
                end += sizes[token]
            begin = end
        yield from self.merged([*map(inner, piece[begin:-1]), self.vocabulary.final[piece[-1]]])

    def merged(self, symbols: list[int]) -> list[int]:
        """The symbols after all merges, the one of lowest rank and furthest left first."""
        rank_of, results = self.vocabulary.ranks.get, self.vocabulary.results
        never = len(results)
        ranks = [rank_of(pair, never) for pair in zip(symbols, symbols[1:])]
        while ranks and (rank := min(ranks)) < never:
            at = ranks.index(rank)
            symbols[at : at + 2] = [results[rank]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((symbols[at - 1], symbols[at]), never)
            if at < len(ranks):
                ranks[at] = rank_of((symbols[at], symbols[at + 1]), never)
        return symbols


class _Known(dict):
    """Ids of the words met lately, up to a fixed number of them."""

    def __init__(self, encoder: Encoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, word: str) -> bytes:
        ids = [
            token for piece in self.encoder.pieces.findall(word) for token in self.encoder.stream(piece.encode())
        ]
        found = np.array(ids, dtype="<u4").tobytes()
        if len(word) <= 64:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = found
        return found


class Decoder:
    """Token ids to text, keeping nothing but the bytes of an unfinished character."""

    def __init__(self, vocabulary: Vocabulary, plain: bool = False):
        """``plain``: the words themselves, one space apart, rather than the vocabulary's spelling of every token."""
        if plain:
            value = {character: byte for byte, character in enumerate(byte_characters())}
            self.bytes = {
                number: bytes(value[character] for character in token.removesuffix(vocabulary.suffix))
                + b" " * token.endswith(vocabulary.suffix)
                for number, token in vocabulary.tokens.items()
                if number not in vocabulary.special.values()
            } | {number: token.encode() + b" " for token, number in vocabulary.special.items()}
        else:
            self.bytes = {number: f" {token}".encode() for number, token in vocabulary.tokens.items()}
        self.skip = 0 if plain else 1

    def decode(self, ids: bytes) -> Iterator[str]:
        """The text in pieces, for ids as ``Encoder.encode`` gives them."""
        state, skip = codecs.getincrementaldecoder("utf-8")("replace"), self.skip
        numbers = np.frombuffer(ids, dtype="<u4")
        for begin in range(0, len(numbers), DECODED_AT_ONCE):
            found = b"".join(map(self.bytes.__getitem__, numbers[begin : begin + DECODED_AT_ONCE].tolist()))
            yield state.decode(found)[skip:]
            skip = 0
        yield state.decode(b"", final=True)


def encoded_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and ``n_tokens`` for every row of ``documents``.

    A null text is an empty one and has no tokens. The tokenizer file is read here and sent to the tasks.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _Coding(_shared(documents, tokenizer_path), _encoded), "doc_id long, n_tokens long, ids binary"
    )


def round_trips(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, and digests of every text's ids and of the text that they decode to."""
    return documents.select("doc_id", "text").mapInArrow(
        _Coding(_shared(documents, tokenizer_path), _digests),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )


def _shared(documents: DataFrame, tokenizer_path: str):
    with open(tokenizer_path, encoding="utf-8") as file:
        return documents.sparkSession.sparkContext.broadcast(file.read())


_coders: dict[int, tuple[Encoder, Decoder]] = {}


class _Coding:
    """Applies ``code`` to every batch with coders that a Python worker builds once for a vocabulary."""

    def __init__(self, content, code):
        self.content, self.code = content, code

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(self.content.value)
        if key not in _coders:
            vocabulary = Vocabulary(self.content.value)
            _coders.clear()
            _coders[key] = Encoder(vocabulary), Decoder(vocabulary)
        pa.default_memory_pool().release_unused()  # a worker keeps what its last task took
        for batch in batches:
            for begin in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(begin, ROWS_AT_ONCE)
                texts = (text.as_py() or "" for text in rows.column("text"))
                yield self.code(rows.column("doc_id"), texts, *_coders[key])


def _encoded(doc_ids: pa.Array, texts: Iterable[str], encoder: Encoder, _) -> pa.RecordBatch:
    ids = [encoder.encode(text) for text in texts]
    counts = pa.array([len(found) // 4 for found in ids], pa.int64())
    return pa.RecordBatch.from_arrays([doc_ids, counts, pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])


def _digests(doc_ids: pa.Array, texts: Iterable[str], encoder: Encoder, decoder: Decoder) -> pa.RecordBatch:
    counts, encoded, decoded = [], [], []
    for text in texts:
        ids = encoder.encode(text)
        counts.append(len(ids) // 4)
        encoded.append(hashlib.sha256(ids).hexdigest())
        digest = hashlib.sha256()
        for piece in decoder.decode(ids):
            digest.update(piece.encode())
        decoded.append(digest.hexdigest())
    return pa.RecordBatch.from_arrays(
        [doc_ids, pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())],
        ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
    )
