"""Exact token counts at every prefix of a text, for SentencePiece BPE models.

``prefix_token_counts`` runs a dynamic program over prefixes.  The BPE encoding of a prefix
ends in exactly one token ``t``, and what stands before ``t`` is encoded as that shorter prefix
is on its own.  So ``count(prefix) = count(prefix without t) + 1``, and ``t`` is the one
vocabulary entry that stays separate from the token before it when both are encoded together.
The result is kept as one signed byte per code point (the change of the count), from which
``count_at`` and ``longest_within`` answer truncation and budget questions without encoding
anything again.

No merge of such a model joins a non-space with a following space, so a text is handled as
runs of spaces with the word behind them, and each distinct run is computed once per task.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staylens.llm.common import BoundedTable, small_batches

SPACE = "▁"  # how the model files write a space
RUNS = re.compile(" +[^ ]*")
STEM = 7


class PrefixCounter:
    """Counts of the tokens of every prefix, for one SentencePiece BPE model file."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.score = {model.id_to_piece(i).replace(SPACE, " "): model.get_score(i) for i in ids
                      if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        self.byte_fallback = any(model.is_byte(i) for i in ids)
        self.longest = max(map(len, self.score))
        if any(re.search("[^ ] ", piece) for piece in self.score):
            raise ValueError("this vocabulary has pieces that go on past the end of a word")
        by_end: dict[str, set[int]] = {}
        for piece in self.score:
            by_end.setdefault(piece[-3:], {1, 2}).add(len(piece))
        self.sizes = {end: sorted(sizes, reverse=True) for end, sizes in by_end.items()}
        self.edges = BoundedTable(self._edges, limit=len(self.score) + 100_000)
        self.stems = BoundedTable(self._extend, limit=60_000)
        self.runs = BoundedTable(self._steps, limit=450_000)

    def _edges(self, token: str) -> tuple[list, list] | None:
        """How a token's first and last part grow while it is merged on its own.

        Two lists, for the left and the right edge, of each part and the score of the merge
        that takes it up (-inf for the whole token).  None if the text doesn't become one token.
        """
        parts, left, right = list(token), [], []
        while len(parts) > 1:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                return None
            i = scores.index(best)
            if i == 0:
                left.append((parts[0], best))
            if i == len(parts) - 2:
                right.append((parts[-1], best))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return left + [(token, -np.inf)], right + [(token, -np.inf)]

    def _stays(self, before: str, token: str) -> bool:
        """Whether two tokens stay apart when their joined text is encoded.

        Follows the parts that meet at the border: they merge if their pair comes first, by
        score and then from the left, before either is taken up inside its own token.
        """
        own = self.edges[token]
        if own is None or not before:
            return own is not None
        left, right, i, j = self.edges[before][1], own[0], 0, 0
        get = self.score.get
        while True:
            a, a_taken = left[i]
            b, b_taken = right[j]
            score = get(a + b)
            if score is not None and score > a_taken and score >= b_taken:
                return False
            if a_taken >= b_taken:
                if a_taken == -np.inf:
                    return True
                i += 1
            else:
                j += 1

    def _steps(self, run: str) -> bytes:
        """The change of the count with each character of a run, as signed bytes.

        Words share their beginnings, so the state after the first characters is looked up.
        """
        if len(run) <= STEM:
            return self.stems[run][2]
        return self._extend(run, *self.stems[run[:STEM]])[2]

    def _extend(self, run: str, last=("",), count=(0,), steps=b"") -> tuple[list, list, bytes]:
        """Go on from the last tokens and counts of the prefixes so far to the end of ``run``."""
        score, longest, stays = self.score, self.longest, self._stays
        last, count, steps, base, before = list(last), list(count), bytearray(steps), 0, count[-1]
        for end in range(len(steps) + 1, len(run) + 1):
            for size in self.sizes.get(run[end - 3 if end > 3 else 0:end], (2, 1)):
                if size <= end:
                    token = run[end - size:end]
                    if (token in score or size == 1) and stays(last[end - size - base], token):
                        break
            now = count[end - size - base] + (1 if token in score else self._unknown(token))
            count.append(now)
            last.append(token)
            steps.append((now - before) & 255)
            before = now
            if len(last) > 4096:  # only the prefixes within one token's reach are needed
                drop = len(last) - longest - 1
                del last[:drop], count[:drop]
                base += drop
        return last, count, bytes(steps)

    def _unknown(self, char: str) -> int:
        return len(char.encode("utf-8", "replace")) if self.byte_fallback else 1

    def steps(self, text: str | None) -> bytes:
        """One signed byte for the leading space that the model adds and for each code point."""
        if not text:
            return b""
        return b"".join(map(self.runs.__getitem__, RUNS.findall(" " + text.replace(SPACE, " "))))


def count_at(steps: bytes, n_chars: int) -> int:
    """Tokens of the first ``n_chars`` code points."""
    return int(np.frombuffer(steps, np.int8)[:n_chars + 1].sum(dtype=np.int64)) if n_chars > 0 else 0


def longest_within(steps: bytes, budget: int) -> int:
    """The most leading code points whose encoding has at most ``budget`` tokens."""
    counts = np.frombuffer(steps, np.int8).cumsum(dtype=np.int64)
    within = np.flatnonzero(counts[1:] <= budget)
    return int(within[-1]) + 1 if len(within) else 0


@lru_cache(maxsize=1)
def prefix_counter(model_file: str) -> PrefixCounter:
    """One counter per Python worker, which keeps its table from task to task."""
    return PrefixCounter(model_file)


def prefix_token_counts(docs: DataFrame, model_file: str, budget: int = 4096,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``n_bytes``, ``n_tokens``, ``budget_chars`` and ``prefix_steps``.

    ``budget_chars`` is the longest prefix, in code points, of at most ``budget`` tokens.
    A null text counts as empty and has no tokens.  Repeated rows give repeated results, other
    columns are not read, and an empty table gives an empty result.
    """
    def count(batches):
        counter = prefix_counter(model_file)
        for batch in small_batches(batches):
            rows = []
            for text in batch.column(1).to_pylist():
                steps = counter.steps(text)
                tokens = int(np.frombuffer(steps, np.int8).sum(dtype=np.int64))
                chars = len(text) if text else 0
                rows.append((len(text.encode("utf-8", "surrogatepass")) if text else 0, tokens,
                             chars if tokens <= budget else longest_within(steps, budget), steps))
            sizes, tokens, chars, steps = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64()),
                 pa.array(chars, pa.int64()), pa.array(steps, pa.binary())],
                [id_col, "n_bytes", "n_tokens", "budget_chars", "prefix_steps"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        count, f"`{id_col}` {kind}, n_bytes long, n_tokens long, budget_chars long, prefix_steps binary")
