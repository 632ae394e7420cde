"""Encode texts piece by piece, frequent pieces only once.

Byte-level tokenizers split a text before they merge.  They never merge what
stands before and behind a single space or line end between two visible
characters, nor letters with signs other than apostrophes.  Texts can
therefore be cut there, and the ids of a text are those of its pieces in
order.  Pieces are found, looked up and put together in numpy.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

#: UTF-8 of white space outside ASCII.
WIDE_SPACES = [
    chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
]
#: Bytes of a remembered piece at most; with its length they fill three 64-bit keys.
KEY_BYTES = 23
#: Ids of a remembered piece at most.
KEY_IDS = 8
_SIGN = np.zeros(256, bool)
_SIGN[[*range(33, 39), *range(40, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_MIX = np.array(0xD6E8FEB86659FD93, np.uint64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 of all texts, some zeros behind it, and the offsets between texts; null is empty."""
    lengths = pa.compute.fill_null(pa.compute.binary_length(column), 0).to_numpy(zero_copy_only=False)
    joined = b"".join(x for x in column.cast(pa.large_binary()).to_pylist() if x) + bytes(16)
    return np.frombuffer(joined, np.uint8), np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces start: at every text and wherever its ids fall apart for certain."""
    space = (data == 32) | (data - np.uint8(9) < 5)
    leads = np.flatnonzero((data == 0xC2) | (data - np.uint8(0xE1) < 3))
    for wide in WIDE_SPACES if len(leads) else ():
        at = leads[data[leads] == wide[0]]
        for i in range(1, len(wide)):
            at = at[data[at + i] == wide[i]]
        for i in range(len(wide)):
            space[at + i] = True
    single = (data == 32) | (data == 10)
    single[1:] &= ~space[:-1]
    single[:-1] &= ~space[1:]
    # A space or line end that closes a text has nothing visible behind it.
    single[offsets[1:] - 1] = False
    cut = single.copy()
    cut[1:] |= single[:-1] & (data[:-1] == 10)
    letter, sign = _LETTER[data], _SIGN[data]
    cut[1:] |= letter[:-1] & sign[1:] | sign[:-1] & letter[1:]
    cut[offsets[-1] :] = False
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


class PieceEncoder:
    """Turns texts into token ids and remembers short pieces.

    ``encode_pieces`` gets distinct pieces as UTF-8 and returns all their ids
    in order and the number of ids of each.  The memory is a table of
    ``slots`` places in which a new piece takes the place of an older one, so
    it never grows.
    """

    def __init__(self, encode_pieces: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], slots: int = 1 << 21):
        self.encode_pieces = encode_pieces
        self.bits = np.uint64(65 - slots.bit_length())
        self.keys = np.zeros((slots, 3), np.uint64)
        self.counts = np.zeros(slots, np.int8)
        self.ids = np.zeros((slots, KEY_IDS), np.uint32)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the offsets between texts in them."""
        data, offsets = text_bytes(column)
        starts = piece_starts(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        sizes = np.diff(starts, append=offsets[-1])
        words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        keys = [words[starts] & _MASKS[np.minimum(sizes, 8)], np.zeros(len(starts), np.uint64), np.minimum(sizes, 255).astype(np.uint64) << np.uint64(56)]
        longer = np.flatnonzero(sizes > 8)
        keys[1][longer] = words[np.minimum(starts[longer] + 8, len(words) - 1)] & _MASKS[np.minimum(sizes[longer] - 8, 8)]
        longer = longer[sizes[longer] > 16]
        keys[2][longer] |= words[np.minimum(starts[longer] + 16, len(words) - 1)] & _MASKS[np.minimum(sizes[longer] - 16, 7)]
        mixed = keys[0] ^ keys[1] * _MIX ^ keys[2] * (_MIX * _MIX)
        mixed = (mixed ^ mixed >> np.uint64(32)) * _MIX
        slot = ((mixed ^ mixed >> np.uint64(29)) * _MIX >> self.bits).astype(np.int64)
        short, known = sizes <= KEY_BYTES, self.keys[slot]
        hit = short & (known[:, 0] == keys[0]) & (known[:, 1] == keys[1]) & (known[:, 2] == keys[2])
        # A piece may also have the place beside its own, if that was taken.
        other = np.flatnonzero(short & ~hit)
        other = other[self.counts[slot[other]] > 0]
        slot[other] ^= 1
        known = self.keys[slot[other]]
        hit[other] = (known[:, 0] == keys[0][other]) & (known[:, 1] == keys[1][other]) & (known[:, 2] == keys[2][other])
        missed = np.flatnonzero(~hit)
        raw = data.tobytes()
        spans = [raw[a:b] for a, b in zip(starts[missed].tolist(), (starts + sizes)[missed].tolist())]
        distinct = {piece: i for i, piece in enumerate(dict.fromkeys(spans))}
        encoded, each = self.encode_pieces(list(distinct))
        which = np.fromiter(map(distinct.__getitem__, spans), np.int64, len(spans))
        long = each[which]

        counts = self.counts[slot].astype(np.int64)
        counts[missed] = long
        ends = np.cumsum(counts)
        begins = ends - counts
        out = np.empty(ends[-1], np.uint32)
        rows = np.flatnonzero(hit)
        for i in range(KEY_IDS):
            rows = rows[counts[rows] > i]
            out[begins[rows] + i] = self.ids[slot[rows], i]
        within = np.arange(long.sum()) - np.repeat(np.cumsum(long) - long, long)
        out[np.repeat(begins[missed], long) + within] = encoded[np.repeat((np.cumsum(each) - each)[which], long) + within]

        keep = (sizes[missed] <= KEY_BYTES) & (long <= KEY_IDS)
        at, into = missed[keep], slot[missed[keep]]
        # Several pieces may want one place: the last one written must own all its parts.
        owner = dict(zip(into.tolist(), range(len(into))))
        into, own = np.fromiter(owner, np.int64, len(owner)), np.fromiter(owner.values(), np.int64, len(owner))
        at = at[own]
        self.keys[into], self.counts[into] = np.stack([key[at] for key in keys], axis=1), counts[at]
        for i in range(KEY_IDS):
            some = counts[at] > i
            self.ids[into[some], i] = out[begins[at[some]] + i]
        return out, np.concatenate([[0], ends])[np.searchsorted(starts, offsets)]
