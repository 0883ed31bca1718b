"""Language identification for texts that may mix languages.

``train_languages`` counts letter trigrams per language.  For a text, every word gets a
likelihood under each language, and expectation-maximisation estimates the shares of the
languages in the text.  A language only stays in the set if it raises the likelihood by more
than a penalty that grows with the logarithm of the number of words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.common import small_batches

BUCKETS = 1 << 17
UNKNOWN = "und"
PIECE_CHARS = 500_000  # texts are taken together up to about this length, which bounds the memory


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter and 0 otherwise."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(0x110000)], np.uint32)


def _trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed trigrams of the words of some texts, where each word starts, and its text.

    A word is a run of letters; a border counts as a letter before and after it.
    """
    joined = "\n".join((text or "").lower() for text in texts) + "\n"
    codes = _letters()[np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)]
    sizes = np.array([len((text or "").lower()) + 1 for text in texts])
    before = np.concatenate([np.zeros(2, np.uint32), codes])
    used = np.flatnonzero((codes > 0) | (before[1:-1] > 0))  # letters, and the border after each word
    hashed = (before[used] * np.uint32(0x9E3779B1) + before[used + 1]) * np.uint32(0x85EBCA6B) + codes[used]
    hashed ^= hashed >> np.uint32(15)
    starts = np.flatnonzero(before[used + 1] == 0)
    text_of = np.searchsorted(np.cumsum(sizes), used[starts], side="right")
    return (hashed * np.uint32(0xC2B2AE35)) >> np.uint32(15), starts, text_of


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihoods of hashed trigrams (rows) under each language (columns)."""

    languages: tuple[str, ...]
    scores: np.ndarray

    def mixtures(self, texts: list[str | None]) -> list[tuple[str, float, list[str], list[float]]]:
        """Main language, its share, and the languages found with their shares, largest first."""
        grams, starts, text_of = _trigrams(texts)
        found = [(UNKNOWN, 0.0, [], [])] * len(texts)
        if not len(starts) or not self.languages:
            return found
        words = np.add.reduceat(self.scores[grams], starts, axis=0, dtype=np.float32)
        top = words.max(axis=1, keepdims=True)
        likely = np.exp(np.maximum(words - top, -60))
        present, first, counts = np.unique(text_of, return_index=True, return_counts=True)
        penalty = np.log(counts + 1.0)

        every = np.ones((len(present), len(self.languages)), bool)
        shares, fit = _fit(likely, first, counts, every)
        alone = np.add.reduceat(np.log(likely), first, axis=0)
        best, gain = np.eye(len(self.languages))[alone.argmax(axis=1)], alone.max(axis=1) - penalty
        mixed = np.flatnonzero(fit - 2 * penalty > gain)  # two languages at least would have to pay off
        if len(mixed):
            rows = np.concatenate([np.arange(first[i], first[i] + counts[i]) for i in mixed])
            sizes = counts[mixed]
            begin = np.cumsum(sizes) - sizes
            order = (-shares[mixed]).argsort(axis=1).argsort(axis=1)
            for size in range(2, min(len(self.languages), 5) + 1):  # the most present languages
                own, fit = _fit(likely[rows], begin, sizes, order < size)
                better = fit - size * penalty[mixed] > gain[mixed]
                best[mixed[better]], gain[mixed[better]] = own[better], (fit - size * penalty[mixed])[better]
        for i, row in zip(present, best):
            names = [j for j in np.argsort(-row, kind="stable") if row[j] > 0]
            found[i] = (self.languages[names[0]], float(min(1.0, row[names[0]])),
                        [self.languages[j] for j in names], [float(row[j]) for j in names])
        return found


def _fit(likely, first, counts, allowed, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text by EM, and the log-likelihood they reach."""
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        joint = likely * np.repeat(shares, counts, axis=0)
        joint /= joint.sum(axis=1, keepdims=True) + 1e-300
        shares = np.add.reduceat(joint, first, axis=0) / counts[:, None]
    total = (likely * np.repeat(shares, counts, axis=0)).sum(axis=1) + 1e-300
    return shares, np.add.reduceat(np.log(total), first)


def train_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    per_language: int = 5_000) -> LanguageModel:
    """Count trigrams of the labelled texts; rows without a text or a language are left out.

    About ``per_language`` texts of each language are used, drawn at random; with fewer, all of
    them.  The model has a fixed number of rows, whatever the corpus.
    """
    labelled = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    names = tuple(sorted(sizes))
    if not names:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32))
    place = {name: i for i, name in enumerate(names)}
    sample = labelled.sampleBy("lang", {name: min(1.0, per_language / sizes[name]) for name in names}, seed=17)

    def count(batches):
        total: dict[int, np.ndarray] = {}
        for batch in small_batches(batches):
            texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lang in set(langs):
                grams = _trigrams([t for t, x in zip(texts, langs) if x == lang])[0]
                now = np.bincount(grams, minlength=BUCKETS)
                total[place[lang]] = total.get(place[lang], 0) + now
        for lang, counts in total.items():
            gram = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(gram), lang), pa.int32()), pa.array(gram, pa.int32()), pa.array(counts[gram])],
                ["lang", "gram", "n"])

    counts = np.full((BUCKETS, len(names)), 0.1)
    rows = sample.mapInArrow(count, "lang int, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    counts[rows["gram"], rows["lang"]] += rows["n"]
    return LanguageModel(names, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def has_letters(text_col: str) -> Column:
    """Whether a text has any letter; a null text has none."""
    @F.pandas_udf("boolean")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: any(map(str.isalpha, text or ""))).astype(bool)

    return found(F.col(text_col))


def with_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                   name: str = "language") -> DataFrame:
    """Add ``name``, a struct of ``lang``, ``score``, ``languages`` and ``shares``.

    ``score`` is the share of the main language, 0 to 1.  A text that is null or has no letter
    gets ``und`` and 0.  Other columns and repeated rows stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, languages array<string>, shares array<double>")
    def detect(texts: pd.Series) -> pd.DataFrame:
        rows = []
        pieces = texts.fillna("").str.len().cumsum() // PIECE_CHARS
        for _, piece in texts.groupby(pieces.to_numpy(), sort=False):
            rows += shared.value.mixtures(piece.tolist())
        return pd.DataFrame(rows, columns=["lang", "score", "languages", "shares"])

    # Spark evaluates a deterministic function again for every filter on its result.
    return docs.withColumn(name, detect.asNondeterministic()(F.col(text_col)))
