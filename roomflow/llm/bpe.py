"""Byte-level byte-pair encoding and decoding of whole documents.

A text is split by the tokenizer's pattern and each piece is merged on its
own. The pattern always starts a new piece at a space before a character that
is not white space, so the stretches between such spaces are encoded once and
then looked up. A segment tree over the byte positions of a piece holds the rank of the
pair that starts there; its root is the leftmost pair of lowest rank. A merge
changes three leaves: the merged pair, its live left neighbour and the pair
that vanished, each with one update per tree level. Pieces of like length are
merged together as rows of one array.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

# Split pattern that the rank files were made for.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_ODD_SPACE = regex.compile(r" (?:\s|$)")
# Memory that a worker keeps for stretches it has seen, and what one takes besides its text and ids.
CACHE_BYTES, ENTRY_BYTES = 8 << 20, 200
CHUNK_CHARS = 1 << 18
# Bytes of texts or ids that are turned into Python objects at a time.
PART_BYTES = 1 << 20
# Pieces beyond this many bytes are merged one by one.
LONG_PIECE = 256
# Above every rank; times LONG_PIECE it still fits 32 bits.
_NONE = np.int32(1 << 22)


def _token_ranks(rank_file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(None, rank_file.splitlines()))}


class Tokens:
    """The bytes of every token, which is all that decoding needs."""

    def __init__(self, rank_file: bytes):
        in_order = sorted(_token_ranks(rank_file).items(), key=lambda item: item[1])
        self.known_ids = np.array([rank for _, rank in in_order])
        self.token_bytes = np.frombuffer(b"".join(token for token, _ in in_order), np.uint8)
        self.token_lengths = np.array([len(token) for token, _ in in_order])
        self.token_ends = np.cumsum(self.token_lengths)

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        if not ids:
            return b""
        at = np.searchsorted(self.known_ids, np.frombuffer(ids, "<u4"))
        lengths = self.token_lengths[at]
        shift = np.repeat(self.token_ends[at] - np.cumsum(lengths), lengths)
        return self.token_bytes[np.arange(len(shift)) + shift].tobytes()


class BytePairs:
    """The merge ranks of one tokenizer."""

    def __init__(self, rank_file: bytes):
        self.split = regex.compile(PATTERN).findall
        self.ranks = ranks = _token_ranks(rank_file)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {(ranks[t[:i]] << 32) | ranks[t[i:]]: rank for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.rank_of = pairs
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int32)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, bytes] = {"": b""}
        self.known_bytes = 0

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NONE)

    def merge_rows(self, ids: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Merge many pieces, one per row of ``ids``, padded to the power of two ``ids.shape[1]``."""
        n, width = ids.shape
        row, place = np.arange(n), np.arange(width, dtype=np.int32)
        following = np.broadcast_to(place + 1, (n, width)).copy()
        previous = np.broadcast_to(place - 1, (n, width)).copy()
        # Leaves hold rank * width + position, so the minimum is the leftmost of the lowest rank.
        tree = np.full((n, 2 * width), _NONE * width, np.int32)
        pair = self._pair_ranks(ids[:, :-1], ids[:, 1:])
        pair[place[1:] >= lengths[:, None]] = _NONE
        tree[:, width:-1] = pair * width + place[:-1]
        size = width
        while size > 1:
            level = tree[:, size:2 * size]
            tree[:, size // 2:size] = np.minimum(level[:, ::2], level[:, 1::2])
            size //= 2

        def put(r: np.ndarray, leaf: np.ndarray, rank: np.ndarray) -> None:
            node = leaf + width
            tree[r, node] = rank * width + leaf
            for _ in range(width.bit_length() - 1):
                node = node >> 1
                tree[r, node] = np.minimum(tree[r, 2 * node], tree[r, 2 * node + 1])

        alive = place < lengths[:, None]
        row = row[tree[:, 1] < _NONE * width]
        while len(row):
            best = tree[row, 1]
            at, rank = best % width, best // width
            gone = following[row, at]
            after = following[row, gone]
            ids[row, at] = rank
            alive[row, gone] = False
            following[row, at] = after
            linked = after < lengths[row]
            previous[row[linked], after[linked]] = at[linked]
            put(row, gone, np.full(len(row), _NONE, np.int32))
            right = np.full(len(row), _NONE, np.int32)
            right[linked] = self._pair_ranks(rank[linked], ids[row[linked], after[linked]])
            put(row, at, right)
            before = previous[row, at]
            has = before >= 0
            put(row[has], before[has], self._pair_ranks(ids[row[has], before[has]], rank[has]))
            row = row[tree[row, 1] < _NONE * width]
        flat = ids[alive].astype("<u4").tobytes()
        ends = np.cumsum(alive.sum(1)) * 4
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def merge_long(self, piece: bytes) -> bytes:
        """Merge one long piece; the same tree in plain lists, one merge at a time."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        n, none, rank_of = len(ids), int(_NONE), self.rank_of
        width = 1 << (n - 1).bit_length()
        following, previous = list(range(1, n + 1)), list(range(-1, n - 1))
        tree = [none * width] * (2 * width)
        for i in range(n - 1):
            tree[width + i] = rank_of.get(ids[i] << 32 | ids[i + 1], none) * width + i
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(leaf: int, rank: int) -> None:
            node = leaf + width
            tree[node] = rank * width + leaf
            while node > 1:
                node >>= 1
                tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] < none * width:
            rank, at = divmod(tree[1], width)
            gone = following[at]
            after = following[gone]
            ids[at], ids[gone], following[at] = rank, -1, after
            put(gone, none)
            if after < n:
                previous[after] = at
            put(at, rank_of.get(rank << 32 | ids[after], none) if after < n else none)
            before = previous[at]
            if before >= 0:
                put(before, rank_of.get(ids[before] << 32 | rank, none))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as little-endian unsigned 32-bit integers."""
        out: list[bytes] = [b""] * len(pieces)
        by_width: dict[int, list[int]] = {}
        for k, piece in enumerate(pieces):
            if piece in self.ranks:
                out[k] = self.ranks[piece].to_bytes(4, "little")
            elif len(piece) > LONG_PIECE:
                out[k] = self.merge_long(piece)
            else:
                by_width.setdefault(1 << (len(piece) - 1).bit_length(), []).append(k)
        for width, group in by_width.items():
            step = max(1, (1 << 16) // width)
            for some in (group[i:i + step] for i in range(0, len(group), step)):
                flat = np.frombuffer(b"".join(pieces[k].ljust(width, b"\0") for k in some), np.uint8)
                lengths = np.array([len(pieces[k]) for k in some])
                for k, ids in zip(some, self.merge_rows(self.byte_ids[flat].reshape(-1, width), lengths)):
                    out[k] = ids
        return out

    def _stretches(self, text: str) -> list[str]:
        """The text cut before every space that starts a piece, or into pieces where spaces are odd."""
        if "\0" in text or _ODD_SPACE.search(text):
            return self.split(text)
        return text.replace(" ", "\0 ").split("\0")

    def _learn(self, stretches: set[str]) -> None:
        split = {s: self.split(s) for s in stretches if not (s.isascii() and s[1:].isalpha() and s[0] == " ")}
        pieces = stretches.difference(split).union(*split.values()).difference(self.known)
        self.known.update(zip(pieces, self.merge([p.encode() for p in pieces])))
        for stretch, own in split.items():
            self.known[stretch] = b"".join([self.known[p] for p in own])
        self.known_bytes += sum(ENTRY_BYTES + len(s) + len(self.known[s]) for s in pieces.union(split))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text; stretches seen lately come from a bounded cache."""
        if self.known_bytes > CACHE_BYTES:
            self._forget()
        cut = [self._stretches(t) for t in texts]
        self._learn(set().union(*cut).difference(self.known))
        return [b"".join(map(self.known.__getitem__, stretches)) for stretches in cut]


@functools.lru_cache(maxsize=2)
def _built(kind: type, rank_file: bytes):
    """``kind`` for a rank file, built once per Python worker."""
    return kind(rank_file)


def _chunks(texts: list[str]) -> Iterator[list[str]]:
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK_CHARS:
            yield texts[start:i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield texts[start:]


def read_ranks(path: str) -> bytes:
    """Content of a rank file (lines of base64 token and rank)."""
    with open(path, "rb") as f:
        return f.read()


def _parts(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts with about ``PART_BYTES`` in ``column``."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(np.diff(np.cumsum(lengths, dtype=np.int64) // PART_BYTES, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(lengths)]):
        yield batch.slice(start, end - start)


def _mapped(df: DataFrame, rank_file: bytes, kind: type, take: str, name: str, convert) -> DataFrame:
    """``df`` plus the binary column ``name`` that ``convert`` makes of ``take`` with a ``kind`` of tokenizer."""
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _built(kind, shared.value)
        for batch in batches:
            for part in _parts(batch, take):
                made = pa.array(convert(tokenizer, part.column(take)), pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, made], [*part.schema.names, name])

    # Ids are unaffected by the order of columns; a clashing column is replaced.
    kept = df.drop(name)
    schema = kept.withColumn(name, F.lit(b"").cast("binary")).schema
    return kept.mapInArrow(run, schema)


def encode_documents(documents: DataFrame, rank_file: bytes) -> DataFrame:
    """``documents`` plus ``tokens``: the text's ids as little-endian unsigned 32-bit integers.

    NULL and empty texts have no ids. Strings of special tokens are ordinary
    text. A column already named ``tokens`` is replaced, others pass through.
    """
    def convert(pairs: BytePairs, column: pa.Array) -> list[bytes]:
        texts = ["" if t is None else t for t in column.to_pylist()]
        return [ids for some in _chunks(texts) for ids in pairs.encode(some)]

    return _mapped(documents, rank_file, BytePairs, "text", "tokens", convert)


def decode_documents(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """``encoded`` plus ``decoded``: the UTF-8 bytes that ``tokens`` stand for."""
    def convert(tokens: Tokens, column: pa.Array) -> list[bytes]:
        return [b"" if ids is None else tokens.decode(ids) for ids in column.to_pylist()]

    return _mapped(encoded, rank_file, Tokens, "tokens", "decoded", convert)
