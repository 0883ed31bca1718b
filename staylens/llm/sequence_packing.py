"""Packing documents into training sequences of a fixed number of tokens.

Documents are tokenised, only longer ones are cut, and the pieces are packed in groups of
bounded size.  Each group starts from best fit (largest piece first, into the fullest sequence
that has room) and is then improved by local search: the emptiest sequence moves a document
to a fuller one, or exchanges one or two of its documents for a smaller one there.  Every such
step raises the sum of squared fills, and sequences that run empty are gone.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.common import small_batches, written
from staylens.llm.word_tokens import word_tokens

GROUP = 20_000


def _best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence of each piece by best fit, largest pieces first."""
    room_for = [[] for _ in range(capacity + 1)]  # sequences by what they have left
    filled, count = 0, 0  # bit r of ``filled``: some sequence has r left
    where = np.empty(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = filled >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            target = room_for[left].pop()
            if not room_for[left]:
                filled ^= 1 << left
        else:
            left, target, count = capacity, count, count + 1
        where[i] = target
        room_for[left - size].append(target)
        filled |= 1 << (left - size)
    return where


def _exchange(b: int, sizes, where, fill, capacity) -> bool:
    """Take as many tokens as one step can from sequence ``b`` to one that is at least as full."""
    own = np.flatnonzero(where == b)
    own = own[np.argsort(sizes[own], kind="stable")]
    # Pieces of one size are alike, so the first two of each size offer all there is to offer.
    own = own[[*range(min(2, len(own))), *(np.flatnonzero(sizes[own[2:]] != sizes[own[:-2]]) + 2)]]
    one, two = np.triu_indices(len(own), 1)
    offers = np.concatenate([sizes[own], sizes[own[one]] + sizes[own[two]]])
    room = np.where((fill >= fill[b]) & (np.arange(len(fill)) != b), capacity - fill, -capacity)
    # What each piece elsewhere can be exchanged for; last, what fits in without an exchange.
    reach = sizes + room[where]
    least = np.full(capacity + 1, capacity + 1)  # the smallest piece that can be exchanged for so many tokens
    usable = np.flatnonzero(reach > sizes)
    np.minimum.at(least, reach[usable], sizes[usable])
    least[max(0, room.max())] = 0
    least = np.minimum.accumulate(least[::-1])[::-1]
    gains = offers - least[offers]
    best = int(gains.argmax())
    gain, offer = int(gains[best]), int(offers[best])
    if gain <= 0:
        return False
    if gain == offer:
        target = int(np.where(room >= offer, room, capacity + 1).argmin())  # the fullest with room
    else:
        back = usable[(sizes[usable] == offer - gain) & (reach[usable] >= offer)]
        back = back[reach[back].argmin()]
        target, where[back] = int(where[back]), b
    where[own[best] if best < len(own) else own[[one[best - len(own)], two[best - len(own)]]]] = target
    fill[target] += gain
    fill[b] -= gain
    return True


def pack(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece of 1 to ``capacity`` tokens.

    The local search ends when the sequences are as few as their tokens allow, or when no step
    from any sequence is left.
    """
    sizes = np.asarray(sizes, np.int64)
    where = _best_fit(sizes, capacity)
    fill = np.bincount(where, weights=sizes).astype(np.int64)
    fewest, changed = -(-int(sizes.sum()) // capacity), True
    while changed:
        changed, done = False, fill == 0
        while not done.all() and (fill > 0).sum() > fewest:
            b = int(np.where(done, capacity + 1, fill).argmin())
            while fill[b] and _exchange(b, sizes, where, fill, capacity):
                changed = True
            done[b] = True
    order = np.argsort(where, kind="stable")
    ends = np.cumsum(sizes[order])
    starts = np.flatnonzero(np.diff(where[order], prepend=-1))
    offset = np.empty(len(sizes), np.int64)
    base = (ends - sizes[order])[starts]
    offset[order] = ends - sizes[order] - np.repeat(base, np.diff(np.append(starts, len(sizes))))
    return where, offset


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of each document: ``piece``, ``start``, ``length`` and ``ids_crc32``."""
    def cut(batches):
        tokens, end = word_tokens(tokenizer_file), np.array([end_id], "<u4").tobytes()
        for batch in small_batches(batches):
            rows = []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = tokens.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            row, piece, *rest = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in rest)],
                [id_col, "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        cut, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long")


def pack_sequences(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every piece of every document: ``sequence_id`` and ``offset`` beside its columns.

    A null text counts as empty and consists of the end id.  Rows with equal ids are packed
    each on its own, and an empty table gives an empty result.  Pieces are packed in random
    groups of about ``GROUP``, which cost at most one partly filled sequence each.
    """
    pieces = written(token_pieces(docs, tokenizer_file, capacity, end_id, id_col, text_col), "pieces")
    groups = max(1, -(-pieces.count() // GROUP))
    columns = [id_col, "piece", "start", "length", "ids_crc32"]

    def place(key, frame):
        where, offset = pack(frame["length"].to_numpy(), capacity)
        return frame[columns].assign(sequence_id=(key[0] << 32) + where, offset=offset)

    kind = docs.schema[id_col].dataType.simpleString()
    # The pieces are read from files, so a repeated task numbers their rows as before.
    group = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).alias("group")
    return pieces.groupBy(group).applyInPandas(
        place, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
