"""License notices in documents, found by conditional compression.

A line that may be a notice is compressed on its own and with each known notice as a raw
Zstandard dictionary.  The notice that saves the largest share of bytes is its candidate, and the
exact differences in wording decide whether the line states that license.  Notices among other
words or over several lines are found by the name of a license behind words that grant it, whole
license texts by their first words, and SPDX tags as they are.
"""

from __future__ import annotations

import difflib
import re
from bisect import bisect_right
from functools import lru_cache
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.common import small_batches

# Usual short notices, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License.",
    "MPL-2.0": "Licensed under the Mozilla Public License, Version 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}
HINT = r"(?i)licen[cs]e|creative commons|\bCC[ -]BY"
ANY_HINT = HINT + r"|\b(?:under|subject\s+to)\b.*\b(?:MIT|[AL]?GPL|BSD|MPL|Apache)|permission\W+is\W+hereby|redistribution\W+and\W+use"
WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
# Words that notices use freely; any other difference means another license or no notice.
FREE = set("a an and are by code content document file in is it licence licensed license of released software terms text the this to "
           "under version work".split())
# How the licenses are named in running text, as lower-case words with one space between them.
_GPL = r"(?:(?:gnu )?general public licen[cs]e|(?:gnu )?gpl)(?: gpl)?(?: as published by the free software foundation)?(?: either)?(?: version)? v?{0}(?:\.0)?|gpl-?v?{0}(?:\.0)?"
_CC = r"(?:cc|creative commons)[ -](?:{0})(?: international)?(?: licen[cs]e)?[ -]4\.0"
NAMED = {
    "Apache-2.0": r"apache(?: software)?(?: licen[cs]e)?(?: version)? v?2(?:\.0)?|apache-2\.0",
    "MIT": r"(?:mit|expat)(?: licen[cs]e|$)|(?<=licensed under )mit",
    "GPL-3.0": _GPL.format(3),
    "GPL-2.0": _GPL.format(2),
    "BSD-3-Clause": r"bsd[ -](?:3|three)-clause|(?:3|three)-clause bsd|(?:new|modified|revised) bsd",
    "MPL-2.0": r"(?:mozilla public licen[cs]e|mpl)(?: version)? v?2(?:\.0)?|mpl-2\.0",
    "CC-BY-4.0": _CC.format("by|attribution"),
    "CC-BY-SA-4.0": _CC.format("by-sa|attribution-sharealike"),
    "CC-BY-NC-4.0": _CC.format("by-nc|attribution-noncommercial"),
}
GRANT = (r"(?<!\S)(?<!not )(?:(?:licen[cs]ed|released|distributed|available|published|provided|covered) )?(?:under|subject to|governed by|licen[cs]e)"
         r"(?: (?:" + "|".join(sorted(FREE | {"conditions", "gnu", "either"})) + r"))* ")
GRANTED = {name: re.compile(GRANT + f"(?:{named})(?!\\S)") for name, named in NAMED.items()}
SENTENCE = re.compile(r"(?:[^.!?\n]|[.!?](?!\s|$)|\n(?!\s*\n))+[.!?]*")
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*(\(?[A-Za-z0-9][\w.+-]*\)?(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(?[\w.+-]+\)?)*)", re.I)
LEAST_SHARE = 0.8  # of the words of a whole license text


def _compressor(text: str):
    import zstandard

    return zstandard.ZstdCompressor(level=19, dict_data=zstandard.ZstdCompressionDict(
        text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))


@lru_cache(maxsize=1)
def _compressors() -> tuple:
    import zstandard

    return zstandard.ZstdCompressor(level=19), {name: _compressor(text) for name, text in NOTICES.items()}


@lru_cache(maxsize=1)
def _license_texts() -> dict[str, tuple]:
    """Words and compressor of each whole license text."""
    texts = {x.name.removesuffix(".txt"): x.read_text("utf-8") for x in files("staylens.llm").joinpath("licenses").iterdir()}
    return {name: (WORD.findall(text.lower()), _compressor(text)) for name, text in sorted(texts.items())}


def _saved(text: str, compressor) -> float:
    data = text.encode("utf-8", "replace")
    return 1 - len(compressor.compress(data)) / len(_compressors()[0].compress(data))


def _differences(known: list[str], words: list[str]) -> tuple[list[str], list[str]]:
    """The words added to a known text and those missing."""
    added, missing = [], []
    for step, a, b, c, d in difflib.SequenceMatcher(None, known, words, autojunk=False).get_opcodes():
        if step != "equal":
            missing += known[a:b]
            added += words[c:d]
    return added, missing


def match_notice(line: str) -> tuple[str, float, list[str], list[str]] | None:
    """The license that a line states, the share of bytes saved, and the words added and missing."""
    alone, known = _compressors()
    data = line.encode("utf-8", "replace")
    size = len(alone.compress(data))
    saved = {name: 1 - len(compressor.compress(data)) / size for name, compressor in known.items()}
    top = max(saved.values())
    words = WORD.findall(line.lower())
    for name in sorted(saved, key=lambda x: (-saved[x], x)):
        if saved[name] <= 0 or saved[name] < top - 0.2:
            break
        notice = WORD.findall(NOTICES[name].lower())
        added, missing = _differences(notice, words)
        if FREE.issuperset(missing) and FREE.issuperset(added):
            return name, saved[name], added, missing
    return None


def _whole_texts(text: str):
    """Start, end and match of each whole license text."""
    found = list(WORD.finditer(text))
    words = [x.group().lower() for x in found]
    joined = " " + " ".join(words) + " "
    best: dict[int, tuple] = {}
    for name, (known, compressor) in _license_texts().items():
        at = joined.find(start := " " + " ".join(known[:8]) + " ")
        while at >= 0:
            first = joined.count(" ", 0, at)
            blocks = difflib.SequenceMatcher(None, known, words[first:first + len(known) * 5 // 4], autojunk=len(known) > 1000).get_matching_blocks()
            if sum(x.size for x in blocks) >= LEAST_SHARE * len(known):
                last = first + blocks[-2].b + blocks[-2].size
                added, missing = _differences(known, words[first:last])
                begin, end = found[first].start(), found[last - 1].end()
                if first not in best or len(added) + len(missing) < best[first][0]:
                    best[first] = len(added) + len(missing), begin, end, (name, _saved(text[begin:end], compressor), added, missing)
            at = joined.find(start, at + 1)
    return [x[1:] for x in best.values()]


def find_notices(text: str) -> list[tuple]:
    """Line, license, share of bytes saved, words added and missing, and wording of each notice."""
    breaks = [i for i, x in enumerate(text) if x == "\n"]
    found = _whole_texts(text)
    taken = [(begin, end) for begin, end, _ in found]

    def add(begin, end, match):
        if match and not any(begin < b and a < end for a, b in taken):
            found.append((begin, end, match))
            taken.append((begin, end))

    for tag in TAG.finditer(text):
        add(*tag.span(), (tag[1], _saved(tag[0], _compressor(f"SPDX-License-Identifier: {tag[1]}")), [], []))
    start = 0
    for line in text.split("\n"):
        if re.search(HINT, line):
            add(start, start + len(line), match_notice(line))
        start += len(line) + 1
    for sentence in SENTENCE.finditer(text) if re.search(ANY_HINT, text) else ():
        places = list(WORD.finditer(sentence[0]))
        words = [x.group().lower() for x in places]
        joined = " ".join(words)
        for name, granted in GRANTED.items():
            for match in granted.finditer(joined):
                first, last = joined.count(" ", 0, match.start()), joined.count(" ", 0, match.end())
                # The sentence as far as it is on the lines of the match.
                begin = max(sentence.start(), text.rfind("\n", 0, sentence.start() + places[first].start()) + 1)
                end = text.find("\n", sentence.start() + places[last].end())
                end = min(sentence.end(), end if end >= 0 else len(text))
                part = text[begin:end].strip()
                add(begin, end, (name, _saved(part, _compressors()[1][name]),
                                 *_differences(WORD.findall(NOTICES[name].lower()), WORD.findall(part.lower()))))
    return [(bisect_right(breaks, begin - 1), *match, text[begin:end]) for begin, end, match in sorted(found, key=lambda x: x[0])]


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per notice: the id, ``line`` (from 0), ``license``, ``saved``, ``added``, ``missing``, ``notice``.

    Every line, sentence and block of every text is looked at; ``line`` is where the notice starts.
    Other words around a notice count as added.  Null and empty texts have no notice, repeated rows give
    repeated results, and an empty table an empty one.
    """
    def scan(batches):
        for batch in small_batches(batches):
            rows = []
            for row, text in enumerate(batch.column(1).to_pylist()):
                rows += [(row, *found) for found in find_notices(text)]
            if rows:
                row, *columns = zip(*rows)
                kinds = (pa.int32(), pa.string(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.string()), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), *map(pa.array, columns, kinds)],
                    [id_col, "line", "license", "saved", "added", "missing", "notice"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).where(F.col(text_col).rlike(ANY_HINT)).mapInArrow(
        scan, f"`{id_col}` {kind}, line int, license string, saved double, added array<string>, "
              "missing array<string>, notice string")
