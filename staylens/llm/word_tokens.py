"""Token ids of whole texts from the tokenizers library, for word-level BPE files.

The library encodes each distinct white-space-free chunk once per Python worker; a text's ids
are those of its chunks in order, the same as when the library gets the whole text.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

from staylens.llm.common import BoundedTable
from staylens.llm.word_pieces import byte_letters, chunks, plain_words


class WordTokens:
    """Encodes texts to little-endian unsigned 32-bit ids with one tokenizer file."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(tokenizer_file)
        self.letters = {byte: letter for byte, letter in enumerate(byte_letters())}
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.words = BoundedTable(self._word, limit=200_000)
        self.chunks = BoundedTable(self._chunk, limit=350_000)

    def _word(self, word: str) -> bytes:
        letters = word if word.isascii() else word.encode("utf-8").decode("latin-1").translate(self.letters)
        return np.array([token.id for token in self.library.model.tokenize(letters)], "<u4").tobytes()

    def _chunk(self, chunk: str) -> bytes:
        words = plain_words(chunk)
        if words is None or any(special in chunk for special in self.special):
            return np.array(self.library.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.words.__getitem__, words))

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; a null text counts as empty."""
        return b"".join(map(self.chunks.__getitem__, chunks(text or "")))


@lru_cache(maxsize=1)
def word_tokens(tokenizer_file: str) -> WordTokens:
    """One encoder per Python worker, which keeps its tables from task to task."""
    return WordTokens(tokenizer_file)
