"""Streaming BPE encoding with bounded lookahead, and incremental decoding.

A token of a BPE encoding can only depend on a limited stretch of text behind it.
``MergeList.lookahead`` computes that length from the merges: whether ``(u, v)`` happens depends
on ``v`` and on the earlier merges that could take away ``v``'s last part, and so on.  The
encoder reads bytes of a word, keeps at most a fixed window, and emits each token as soon as
the window reaches that far past its end.  Words of any length thus need constant memory, and
the ids equal those of encoding the word at once.

The decoder is a state machine from ids to text: it keeps the bytes of an unfinished character
between calls and emits text as soon as it is complete.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staylens.llm.common import BoundedTable, small_batches
from staylens.llm.word_pieces import byte_letters, chunks, plain_words

NEVER = (1 << 60, -1)


class MergeList:
    """The merges of a BPE model over token ids, with the lookahead that they need."""

    def __init__(self, vocab: dict[str, int], merges: list, end: str):
        self.pairs: dict[tuple[int, int], tuple[int, int]] = {}
        size = {token: len(token.removesuffix(end)) if end else len(token) for token in vocab}
        last_part: dict[str, str] = {}
        reach: dict[str, int] = {}
        self.lookahead, self.longest = 0, max(size.values())
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.pairs.setdefault((vocab[left], vocab[right]), (rank, vocab[left + right]))
            last_part.setdefault(left + right, right)
            needed, part = 0, right
            while part is not None:  # an earlier merge may take any part that ends where ``right`` ends
                needed, part = max(needed, reach.get(part, 0)), last_part.get(part)
            needed += size[right]
            reach[left] = max(reach.get(left, 0), needed)
            self.lookahead = max(self.lookahead, needed)

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the merges to a list of ids in place, best rank first, leftmost first."""
        get = self.pairs.get
        ranks = [get(pair, NEVER) for pair in zip(ids, ids[1:])]
        while ranks:
            best = min(ranks)
            if best is NEVER:
                break
            i = ranks.index(best)
            ids[i:i + 2] = [best[1]]
            del ranks[i]
            if i:
                ranks[i - 1] = get((ids[i - 1], ids[i]), NEVER)
            if i < len(ranks):
                ranks[i] = get((ids[i], ids[i + 1]), NEVER)
        return ids


class WordTransducer:
    """Encodes and decodes with one tokenizer file (BPE over bytes with a word-end mark)."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["decoder"] is not None:
            raise ValueError("only tokenizer files that decode to their tokens are supported")
        vocab, self.end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        self.rules = Tokenizer.from_file(tokenizer_file)  # for normalising unusual characters
        self.merges = MergeList(vocab, spec["model"]["merges"], self.end)
        letters = byte_letters()
        self.letter_byte = {letter: byte for byte, letter in enumerate(letters)}
        self.inner = [vocab[x] for x in letters]
        self.final = [vocab[x + self.end] for x in letters]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.token_bytes = {i: token.encode("utf-8") for token, i in [*vocab.items(), *self.special.items()]}
        self.words = BoundedTable(lambda word: np.array(
            list(self.encode_word([word.encode("utf-8")])), "<u4").tobytes(), limit=200_000)
        self.chunks = BoundedTable(self._chunk, limit=350_000)

    def encode_word(self, parts: Iterable[bytes]) -> Iterator[int]:
        """Ids of one word whose bytes arrive in parts; keeps a window of fixed size."""
        ahead, step = self.merges.lookahead, max(self.merges.longest, 64)
        window = bytearray()
        for part in parts:
            for start in range(0, len(part), step):
                window += part[start:start + step]
                while len(window) > ahead + step:  # what is left holds the word's last byte
                    used = 0
                    for token in self.merges.merge([self.inner[b] for b in window[:ahead + step]]):
                        size = self._size(token)
                        if used + size > step:
                            break
                        used += size
                        yield token
                    del window[:used]
        if window:
            yield from self.merges.merge([self.inner[b] for b in window[:-1]] + [self.final[window[-1]]])

    def _size(self, token: int) -> int:
        """Bytes of text that a token inside a word stands for."""
        return len(self.token_bytes[token].decode("utf-8"))

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a white-space-free chunk."""
        words = plain_words(chunk)
        if words is not None and not (self.specials and self.specials.search(chunk)):
            found = map(self.words.__getitem__, words)
        else:
            found = []
            for part in self.specials.split(chunk) if self.specials else [chunk]:
                if part in self.special:
                    found.append(self.special[part].to_bytes(4, "little"))
                elif part:
                    normal = self.rules.normalizer.normalize_str(part)
                    for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(normal):
                        data = bytes(self.letter_byte[x] for x in word)
                        found.append(np.array(list(self.encode_word([data])), "<u4").tobytes())
        return b"".join(found)

    def encode(self, text: str | None) -> bytes:
        """Little-endian 32-bit ids of a text."""
        return b"".join([self.chunks[chunk] for chunk in chunks(text or "") if chunk])

    def decode(self, ids: bytes, step: int = 1 << 16) -> Iterator[str]:
        """The text of little-endian 32-bit ids, in parts."""
        decoder = self.decoder()
        for start in range(0, len(ids), 4 * step):
            yield decoder.feed(np.frombuffer(ids[start:start + 4 * step], "<u4").tolist())
        yield decoder.feed([], last=True)

    def decoder(self) -> TextDecoder:
        return TextDecoder(self.token_bytes)


class TextDecoder:
    """Turns ids into text as they arrive: tokens with one space between them."""

    def __init__(self, token_bytes: dict[int, bytes]):
        self.token_bytes, self.between = token_bytes, b""
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: list[int], last: bool = False) -> str:
        data = b" ".join(map(self.token_bytes.__getitem__, ids))
        if ids:
            data, self.between = self.between + data, b" "
        return self.characters.decode(data, last)


@lru_cache(maxsize=1)
def word_transducer(tokenizer_file: str) -> WordTransducer:
    """One transducer per Python worker, which keeps its tables from task to task."""
    return WordTransducer(tokenizer_file)


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Per row: ``ids`` (little-endian unsigned 32-bit), ``n_tokens`` and ``decoded`` text.

    A null text counts as empty: no ids, empty decoded text.  Repeated rows give repeated
    results, other columns are not read, and an empty table gives an empty result.
    """
    return _encode(docs, tokenizer_file, id_col, text_col, "ids binary, decoded string",
                   lambda ids, decoded: (ids, "".join(decoded)))


def text_digests(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """As ``encode_texts``, with SHA-256 digests of the ids and of the decoded text instead."""
    def digests(ids, decoded):
        text = hashlib.sha256()
        for part in decoded:
            text.update(part.encode("utf-8"))
        return hashlib.sha256(ids).hexdigest(), text.hexdigest()

    return _encode(docs, tokenizer_file, id_col, text_col, "ids_sha256 string, decoded_sha256 string", digests)


def _encode(docs, tokenizer_file, id_col, text_col, columns, outputs) -> DataFrame:
    names = [c.split()[0] for c in columns.split(", ")]

    def encode(batches):
        transducer = word_transducer(tokenizer_file)
        for batch in small_batches(batches):
            rows = []
            for text in batch.column(1).to_pylist():
                ids = transducer.encode(text)
                rows.append((len(ids) // 4, *outputs(ids, transducer.decode(ids))))
            sizes, *rest = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), *map(pa.array, rest)],
                [id_col, "n_tokens", *names])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(encode, f"`{id_col}` {kind}, n_tokens long, {columns}")
