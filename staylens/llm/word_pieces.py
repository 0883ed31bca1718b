"""Splitting text into the words that a word-level BPE tokenizer encodes one by one.

Covers tokenizer files that lower-case, normalise to NFC, drop white space and split into
letter runs, single digits and punctuation runs.  No step looks past white space, so a text
can be handled as its white-space-free chunks, each of which needs encoding only once.
"""

from __future__ import annotations

import re

# ASCII and the accented Latin-1 letters: NFC leaves them as they are, and lower-casing and
# character classes are the same in every Unicode version.
PLAIN = re.compile(r"[!-~À-ÿ]+")
WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")


def chunks(text: str) -> list[str]:
    """White-space-free chunks of a text (other white space than these two may remain)."""
    return text.replace("\n", " ").split(" ")


def plain_words(chunk: str) -> list[str] | None:
    """The words of a chunk of plain characters; None if it needs the tokenizer's own rules."""
    return WORDS.findall(chunk.lower()) if PLAIN.fullmatch(chunk) else None


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies use for each of the 256 bytes.

    Printable Latin-1 bytes stand for themselves; the others take the letters from 256 on.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(rest)) for b in range(256)]
