"""Byte-pair encoding and decoding of whole texts with a rank file.

A segment tree over the byte positions of a piece holds, in every node, the
lowest merge rank below it together with its leftmost position.  The root
names the next merge; the merge changes the pairs of two live neighbours at
most, so a few leaves and their ancestors are updated.  Many pieces of similar
length are merged side by side in numpy, one merge of each per step; a few,
such as very long words, one after another.
"""

from __future__ import annotations

import base64
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from logfold.llm.batches import add_columns
from logfold.llm.pieces import PieceEncoder

#: Contractions, words, numbers, other signs and white space, as the rank files expect them.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NEVER = np.int64(1) << 62
#: Tree leaves that are merged side by side.
LEAVES = 1 << 16
#: Pieces of similar length from which on merging side by side is faster.
SIDE_BY_SIDE = 24


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a file with a base64 token and its rank on each line.

    The driver holds the vocabulary, whose size does not depend on the data.
    """
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class BytePairs:
    """The merges that a table of token ranks allows."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        rules = [
            (left << 32 | right, rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        ]
        pairs = np.array(sorted(rules), np.int64).reshape(-1, 2)
        self.keys, self.values = np.append(pairs[:, 0], NEVER), np.append(pairs[:, 1], NEVER)

    def pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair, ``NEVER`` where the vocabulary lacks it."""
        keys = left << 32 | right
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.values[at], NEVER)

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece; pieces that are tokens themselves stay whole."""
        out = [b""] * len(pieces)
        by_size: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if (rank := self.ranks.get(piece)) is not None:
                out[i] = rank.to_bytes(4, "little")
            elif piece:
                by_size.setdefault(max(2, 1 << (len(piece) - 1).bit_length()), []).append(i)
        for size, members in by_size.items():
            step = max(1, LEAVES // size)
            for start in range(0, len(members), step):
                some = members[start : start + step]
                own = [pieces[i] for i in some]
                merged = self._merge(own, size) if len(some) >= SIDE_BY_SIDE else [self._merge_one(piece, size) for piece in own]
                for i, ids in zip(some, merged):
                    out[i] = ids
        return out

    def _merge_one(self, piece: bytes, size: int) -> bytes:
        end, ranks, never = len(piece), self.ranks, int(NEVER)
        tokens = self.of_byte[np.frombuffer(piece, np.uint8)]
        first = self.pair_rank(tokens[:-1], tokens[1:])
        nodes = np.full(2 * size, NEVER)
        nodes[size : size + end - 1] = np.where(first < NEVER, first * size + np.arange(end - 1), NEVER)
        level = size // 2
        while level:
            nodes[level : 2 * level] = nodes[2 * level : 4 * level].reshape(-1, 2).min(axis=1)
            level //= 2
        tree, after, before = nodes.data, np.arange(1, end + 2).data, np.arange(-1, end).data

        def put(at: int, rank: int | None) -> None:
            node, value = size + at, never if rank is None else rank * size + at
            # Nodes above one that keeps its value keep theirs.
            while node and tree[node] != value:
                tree[node] = value
                value = min(value, tree[node ^ 1])
                node >>= 1

        while (root := tree[1]) < never:
            at = root % size
            gone = after[at]
            following = after[at] = after[gone]
            before[following] = at
            put(gone, None)
            put(at, ranks.get(piece[at : after[following]]) if following < end else None)
            left = before[at]
            if left >= 0:
                put(left, ranks.get(piece[left:following]))
        ids, at = [], 0
        while at < end:
            ids.append(ranks[piece[at : after[at]]])
            at = after[at]
        return np.array(ids, "<u4").tobytes()

    def _merge(self, pieces: list[bytes], size: int) -> list[bytes]:
        lengths = np.array([len(p) for p in pieces])
        flat = np.frombuffer(b"".join(p.ljust(size, b"\0") for p in pieces), np.uint8).reshape(-1, size)
        tokens = self.of_byte[flat]
        place = np.arange(size)
        after = np.broadcast_to(place + 1, flat.shape).copy()
        before = np.broadcast_to(place - 1, flat.shape).copy()
        live = place < lengths[:, None]
        # A node is rank * size + position, so the smaller one is the lower rank, leftmost first.
        tree = np.full((len(pieces), 2 * size), NEVER)
        ranks = self.pair_rank(tokens[:, :-1], tokens[:, 1:])
        allowed = (ranks < NEVER) & live[:, 1:]
        tree[:, size : 2 * size - 1] = np.where(allowed, ranks * size + place[:-1], NEVER)
        level = size // 2
        while level:
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
            level //= 2
        rows = np.flatnonzero(tree[:, 1] < NEVER)
        while len(rows):
            root = tree[rows, 1]
            at = root % size
            gone = after[rows, at]
            tokens[rows, at] = root // size
            live[rows, gone] = False
            following = after[rows, gone]
            after[rows, at] = following
            inside = following < lengths[rows]
            before[rows[inside], following[inside]] = at[inside]
            right = np.where(inside, self.pair_rank(tokens[rows, at], tokens[rows, np.minimum(following, size - 1)]), NEVER)
            self._put(tree, rows, gone, np.full(len(rows), NEVER), size)
            self._put(tree, rows, at, right, size)
            left = before[rows, at]
            some = left >= 0
            self._put(tree, rows[some], left[some], self.pair_rank(tokens[rows[some], left[some]], tokens[rows[some], at[some]]), size)
            rows = rows[tree[rows, 1] < NEVER]
        ids = tokens[live].astype("<u4").tobytes()
        ends = np.cumsum(live.sum(axis=1)) * 4
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    @staticmethod
    def _put(tree: np.ndarray, rows: np.ndarray, at: np.ndarray, ranks: np.ndarray, size: int) -> None:
        """Set one leaf in each tree and update the nodes above it."""
        tree[rows, size + at] = np.where(ranks < NEVER, ranks * size + at, NEVER)
        node = (size + at) // 2
        while node.size and node[0]:
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            node = node // 2


IDS = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType()))])
DECODED = T.StructType([T.StructField("decoded", T.BinaryType())])


def piece_encoder(ranks: dict[bytes, int], pattern: str) -> PieceEncoder:
    merges, split = BytePairs(ranks), regex.compile(pattern)

    def encode_pieces(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        texts = [piece.decode() for piece in pieces]
        words = [[p] if p.isalpha() or t[1:].isalpha() and t[0] == " " else [w.encode() for w in split.findall(t)] for p, t in zip(pieces, texts)]
        distinct = list(set().union(*words))
        known = dict(zip(distinct, merges.encode(distinct)))
        ids = [known[each[0]] if len(each) == 1 else b"".join([known[w] for w in each]) for each in words]
        return np.frombuffer(b"".join(ids), "<u4"), np.array([len(each) // 4 for each in ids], np.int64)

    return PieceEncoder(encode_pieces, slots=1 << 18)


_encoders: dict[tuple[str, int], PieceEncoder] = {}


def _shared(key: tuple[str, int], make: Callable[[], PieceEncoder]) -> PieceEncoder:
    """One encoder for all tasks of a Python worker."""
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = make()
    return _encoders[key]


def _text_encoder(ranks: dict[bytes, int], pattern: str, key: tuple[str, int]) -> Callable[[pa.Array], pa.Array]:
    encoder = _shared(key, lambda: piece_encoder(ranks, pattern))

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder.encode(texts)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.view(np.int32)))

    return encode


def _id_decoder(ranks: dict[bytes, int]) -> Callable[[pa.Array], pa.Array]:
    tokens = {rank: token for token, rank in ranks.items()}
    order = sorted(tokens)
    sizes = np.zeros(order[-1] + 1, np.int64)
    sizes[order] = [len(tokens[rank]) for rank in order]
    starts = np.cumsum(sizes) - sizes
    letters = np.frombuffer(b"".join(tokens[rank] for rank in order), np.uint8)

    def decode(lists: pa.Array) -> pa.Array:
        values = lists.flatten().to_numpy(zero_copy_only=False)
        if len(values) and (values.min() < 0 or values.max() >= len(sizes) or not sizes[values].all()):
            raise ValueError("an id is not in the vocabulary")
        long = sizes[values]
        ends = np.cumsum(long)
        data = letters[np.repeat(starts[values] - (ends - long), long) + np.arange(long.sum())].tobytes()
        counts = pa.compute.fill_null(pa.compute.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])].tolist()
        return pa.array([data[a:b] if v else None for a, b, v in zip(bounds, bounds[1:], lists.is_valid().to_pylist())], pa.binary())

    return decode


def _key(ranks: dict[bytes, int], pattern: str) -> tuple[str, int]:
    return pattern, hash(frozenset(ranks.items()))


def encode_texts(df: DataFrame, ranks: dict[bytes, int], text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``ids``, the token ids of each whole text; an empty list for a null or empty one.

    No special tokens are recognised or added.
    """
    key = _key(ranks, pattern)

    def make():
        encode = _text_encoder(ranks, pattern, key)
        return lambda texts: [encode(texts)]

    return add_columns(df, text, IDS, make)


def decode_ids(df: DataFrame, ranks: dict[bytes, int], ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that each list of ids stands for; null for a null list.

    An id outside the vocabulary raises an error.
    """

    def make():
        decode = _id_decoder(ranks)
        return lambda lists: [decode(lists)]

    return add_columns(df, ids, DECODED, make, limit=1 << 18)


def encode_and_decode(df: DataFrame, ranks: dict[bytes, int], text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``ids`` as ``encode_texts`` does and ``decoded`` as ``decode_ids`` does from them.

    Both run in one Python worker for each task, which takes half the memory
    of two calls in a row.
    """
    key = _key(ranks, pattern)

    def make():
        encode, decode = _text_encoder(ranks, pattern, key), _id_decoder(ranks)

        def function(texts: pa.Array) -> list[pa.Array]:
            ids = encode(texts)
            return [ids, decode(ids)]

        return function

    return add_columns(df, text, T.StructType(list(IDS) + list(DECODED)), make, limit=1 << 18)
