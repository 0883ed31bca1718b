"""Range coder for blocks of token ids, driven by mixed order-0 to order-2 predictions.

A block is split into lanes that are coded side by side as NumPy vectors.  All lanes share one
adaptive model, which starts empty in every block:

- order 0: how often each id has occurred in the block so far;
- order 1 and 2: the id that last followed the previous id, and the previous two ids.

The probability of an id is a mixture of the three, with weights learned for each pair of
confidences in the two guesses.  All arithmetic is on integers, so any machine decodes it.

Layout: header (magic, ids, lanes, alphabet size), the sorted distinct ids, the number of
32-bit words per lane, the words, and a CRC-32 of all before it.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"IDB1"
HEADER = struct.Struct("<4sQII")
WEIGHT_BITS, CONTEXT_BITS, REFRESH, LANE = 8, 18, 16, 256
U = np.uint64
# Change of a guess's confidence (0 to 7): halved by a miss, one more with a hit.
CHANGE = np.array([(c >> 1) - c for c in range(8)] + [int(c < 7) for c in range(8)])


class MixedModel:
    """The adaptive model that encoder and decoder update in the same way."""

    def __init__(self, symbols: int, lanes: int):
        self.bits = max(18, (4 * symbols).bit_length())
        self.counts = np.ones(symbols, np.int64)
        self.one = np.zeros(symbols, np.int64)  # guess * 8 + confidence, by the previous symbol
        self.two = np.zeros(1 << CONTEXT_BITS, np.int64)  # the same, by a hash of the previous two
        self.outcomes = np.ones((64, 4), np.int64)
        self.previous = np.zeros((2, lanes), np.int64)
        self.recent: list[np.ndarray] = []
        self.steps = 0
        self._refresh()

    def _refresh(self) -> None:
        """Take the symbols since the last call into the order-0 shares and the weights."""
        if self.recent:
            self.counts += 32 * np.bincount(np.concatenate(self.recent), minlength=len(self.counts))
            self.recent = []
        room = (1 << self.bits) - len(self.counts)
        ends = np.cumsum(self.counts)
        self.starts = np.concatenate([[0], ends * room // ends[-1] + np.arange(1, len(ends) + 1)])
        self.symbol_at = None
        total = self.outcomes.sum(axis=1)
        first, second = (1 + self.outcomes[:, i] * ((1 << WEIGHT_BITS) - 3) // total for i in (1, 2))
        self.weights = first << self.bits, second << self.bits, (1 << WEIGHT_BITS) - first - second

    def predict(self):
        """The guesses of order 1 and 2 with their weights, and the weight of order 0."""
        before, last = self.previous[:, :self.lanes]
        self.context = (before * 40503 + last * 30011) & ((1 << CONTEXT_BITS) - 1)
        self.entries = self.one[last], self.two[self.context]
        self.bucket = (self.entries[0] & 7) * 8 + (self.entries[1] & 7)
        self.guesses = self.entries[0] >> 3, self.entries[1] >> 3
        return (*self.guesses, *(w[self.bucket] for w in self.weights))

    def update(self, symbols: np.ndarray) -> None:
        hits = [guess == symbols for guess in self.guesses]
        for table, key, entry, hit in zip((self.one, self.two), (self.previous[1, :self.lanes], self.context),
                                          self.entries, hits):
            changed = entry + CHANGE[(entry & 7) + 8 * hit]
            fresh = np.flatnonzero((entry & 7 == 0) & ~hit)  # an unsure guess gives way to the new symbol
            changed[fresh] = symbols[fresh] << 3
            table[key] = changed
        self.outcomes += np.bincount(self.bucket * 4 + np.maximum(hits[0], hits[1] * 2), minlength=256).reshape(64, 4)
        self.previous = np.stack([self.previous[1, :self.lanes], symbols])
        self.recent.append(symbols)
        self.steps += 1
        if self.steps % REFRESH == 0:
            self._refresh()

    def decode(self, target: np.ndarray, guesses) -> np.ndarray:
        """The symbols whose shares hold the target values."""
        if self.symbol_at is None:
            self.symbol_at = np.repeat(np.arange(len(self.counts)), np.diff(self.starts))
        one, two, first, second, rest = guesses
        swap = one > two
        # take the guesses' own shares out, the lower symbol's first: each lies at its symbol's end
        for guess, share in ((np.minimum(one, two), np.where(swap, second, first)),
                             (np.maximum(one, two), np.where(swap, first, second))):
            end = rest * self.starts[guess + 1]
            target = np.minimum(target, np.maximum(target - share, end - 1))
        return self.symbol_at[target // rest]

    def share(self, symbols: np.ndarray, guesses) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of the symbols' shares of the whole, 2 ** (bits + WEIGHT_BITS)."""
        one, two, first, second, rest = guesses
        low = self.starts[symbols]
        start = rest * low + first * (one < symbols) + second * (two < symbols)
        size = rest * (self.starts[symbols + 1] - low) + first * (one == symbols) + second * (two == symbols)
        return start.view(U), size.view(U)


def _lane_sizes(n: int) -> np.ndarray:
    """Ids per lane, longest lanes first, so that the lanes still coded are always the first ones."""
    lanes = max(1, -(-n // LANE))
    return np.full(lanes, n // lanes) + (np.arange(lanes) < n % lanes)


def encode_block(ids: np.ndarray) -> bytes:
    """One self-contained block for unsigned 32-bit ids."""
    ids = np.asarray(ids, np.uint32)
    if ids.max(initial=0) < 1 << 22:  # a lookup instead of a sort, for the usual vocabularies
        alphabet = np.flatnonzero(np.bincount(ids))
        place = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
        place[alphabet] = np.arange(len(alphabet))
        symbols = place[ids]
    else:
        alphabet, symbols = np.unique(ids, return_inverse=True)
    sizes = _lane_sizes(len(ids)) if len(ids) else np.zeros(0, np.int64)
    lanes = len(sizes)
    first = np.cumsum(sizes) - sizes
    words = np.zeros((int(sizes.max(initial=0)) + 2, lanes), U)
    used = np.zeros(lanes, np.int64)
    if lanes:
        model = MixedModel(len(alphabet), lanes)
        low, span = np.zeros(lanes, U), np.full(lanes, ~U(0), U)
        shift = U(model.bits + WEIGHT_BITS)
        for step in range(int(sizes.max())):
            model.lanes = n = int((sizes > step).sum())
            now = symbols[first[:n] + step]
            start, size = model.share(now, model.predict())
            unit = span[:n] >> shift
            bottom = low[:n] + unit * start
            carry = np.flatnonzero(bottom < low[:n])
            words[used[carry] - 1, carry] += U(1)
            low[:n], span[:n] = bottom, unit * size
            full = np.flatnonzero(span[:n] < U(1 << 32))
            words[used[full], full] = low[full] >> U(32)
            used[full] += 1
            low[full] <<= U(32)
            span[full] <<= U(32)
            model.update(now)
        lane = np.arange(lanes)
        for part in (low >> U(32), low & U(0xFFFFFFFF)):
            words[used, lane] = part
            used += 1
        for row in range(len(words) - 1, 0, -1):  # pass carries on to the words before
            words[row - 1] += words[row] >> U(32)
    data = b"".join([
        HEADER.pack(MAGIC, len(ids), lanes, len(alphabet)), alphabet.astype("<u4").tobytes(),
        used.astype("<u4").tobytes(), words.T[np.arange(len(words)) < used[:, None]].astype("<u4").tobytes()])
    return data + struct.pack("<I", zlib.crc32(data))


def decode_block(data: bytes) -> np.ndarray:
    """The ids of a block; fails if the block isn't as it was written."""
    if len(data) < HEADER.size + 4 or zlib.crc32(data[:-4]) != struct.unpack("<I", data[-4:])[0]:
        raise ValueError("damaged block of token ids")
    magic, n, lanes, symbols = HEADER.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a block of token ids")
    body = np.frombuffer(data, "<u4", (len(data) - HEADER.size - 4) // 4, HEADER.size)
    if not n:
        return np.zeros(0, np.uint32)
    alphabet, used, words = body[:symbols], body[symbols:symbols + lanes].astype(np.int64), body[symbols + lanes:].astype(U)
    at = np.cumsum(used) - used
    code = (words[at] << U(32)) | words[at + 1]
    at += 2
    words = np.concatenate([words, np.zeros(1, U)])
    sizes = _lane_sizes(n)
    first, out = np.cumsum(sizes) - sizes, np.empty(n, np.int64)
    model, span = MixedModel(symbols, lanes), np.full(lanes, ~U(0), U)
    shift = U(model.bits + WEIGHT_BITS)
    top = U((1 << int(shift)) - 1)
    for step in range(int(sizes.max())):
        model.lanes = n = int((sizes > step).sum())
        guesses = model.predict()
        unit = span[:n] >> shift
        now = model.decode(np.minimum(code[:n] // unit, top).astype(np.int64), guesses)
        start, size = model.share(now, guesses)
        code[:n] -= unit * start
        span[:n] = unit * size
        full = np.flatnonzero(span[:n] < U(1 << 32))
        code[full] = (code[full] << U(32)) | words[at[full]]
        at[full] += 1
        span[full] <<= U(32)
        out[first[:n] + step] = now
        model.update(now)
    return alphabet[out]
