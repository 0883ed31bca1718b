"""Periodic runs of words: stretches in which the same few words come again and again.

Compare a text with itself, shifted by some lag: words that agree form a diagonal, whose match
length grows with every further word.  A diagonal that ends long enough is a run with the lag as
its period.  Only diagonals that can become runs are followed: each word looks up its nearest
earlier occurrence together with the words before it, over 1, 2, 4, ... words.  Inside a run of
period ``q``, the nearest earlier occurrence of at least ``q`` words is exactly ``q`` back, so every
run shows as one diagonal among the lags up to that number of words, and as none of its multiples.
The work grows with ``n log² n`` for a text of ``n`` words, also if it repeats a single word.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staylens.llm.common import small_batches

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def find_runs(words: list, shortest: int = 6, repeats: int = 4) -> list[tuple[int, int, int]]:
    """Runs as (start, length, period), by start, then period.

    A run is a longest stretch with ``period`` as its smallest period and at least ``shortest``
    words and ``repeats`` periods.
    """
    n, known = len(words), {}
    longest_lag = n // repeats
    names = np.fromiter(map(known.setdefault, words, count()), np.int64, n)  # a word's first place is its name
    at, keys, span, runs = np.arange(n), names, 1, []
    while len(at) and span < 2 * longest_lag + 1:
        order = np.argsort(keys, kind="stable")
        places, sorted_keys = at[order], keys[order]
        same = sorted_keys[1:] == sorted_keys[:-1]
        lags = np.diff(places)
        near = same & (lags <= longest_lag)
        earlier = np.zeros(n, np.int64)
        earlier[places[1:][near]] = lags[near]

        # Diagonals: neighbouring words with the same lag.
        ends = np.flatnonzero((2 * earlier > span) & (earlier <= span))
        if len(ends):
            cut = np.flatnonzero((np.diff(ends) > 1) | (np.diff(earlier[ends]) != 0))
            first, last = ends[np.append(0, cut + 1)], ends[np.append(cut, len(ends) - 1)]
            period = earlier[first]
            start = first - span + 1 - period
            length = last - start + 1
            enough = length >= np.maximum(shortest, repeats * period)
            runs += zip(start[enough].tolist(), length[enough].tolist(), period[enough].tolist())

        # Twice as many words can only occur again where both halves do.
        names = np.full(n, -1)
        names[places] = np.cumsum(np.append(0, ~same))
        again = np.zeros(n, bool)
        again[places[1:][near]] = again[places[:-1][near]] = True
        at = np.flatnonzero(again[span:] & again[:-span]) + span
        keys = names[at - span] * n + names[at]
        span *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that a run repeats: of each run, one period stays."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return [word for word, keep in zip(words, kept) if keep] if runs else words


def _strength(run: tuple[int, int, int]) -> tuple:
    return -Fraction(run[1], run[2]), run[0], run[2]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = 6,
                  repeats: int = 4) -> DataFrame:
    """Per row: the id, ``runs``, ``strongest`` and ``collapsed``.

    ``runs`` lists start, length and period of every run in words, which ASCII white space separates.
    ``strongest`` is the run with the most repetitions (then the first, then the one with the shortest
    period), null without runs.  ``collapsed`` is the text with one period left of each run and one
    space between words.  A null text counts as empty.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def scan(batches):
        for batch in small_batches(batches, rows=256):
            found, best, texts = [], [], []
            for text in batch.column(1):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                runs = find_runs(words, shortest, repeats)
                found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
                best.append(found[-1][runs.index(min(runs, key=_strength))] if runs else None)
                texts.append(b" ".join(collapsed(words, runs)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.list_(RUN)), pa.array(best, RUN),
                 pa.array(texts, pa.binary()).cast(pa.string())], [id_col, "runs", "strongest", "collapsed"])

    run = "struct<start:bigint,length:bigint,period:bigint>"
    return docs.select(id_col, docs[text_col].cast("string").alias("text")).mapInArrow(
        scan, f"`{id_col}` {kind}, runs array<{run}>, strongest {run}, collapsed string")
