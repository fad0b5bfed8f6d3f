"""Counts over a whole text that quality rules and the quality classifier judge by."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from roomledger.llm.words import texts, window_hashes, word_hashes

REPEAT_WORDS = 5
SYMBOLS = b"#*$%&|<>"
_SPACE = b" \t\n\v\f\r"
_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + _UPPER.lower()
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_MARK_RUN = re.compile(rb"[!-/:-@\[-`{-~]{2,}")
_LONE_MARK = re.compile(rb"(?<![^ \t-\r])[!-/:-@\[-`{-~]+(?![^ \t-\r])")

COUNTS = {
    "n_words": "runs of visible characters",
    "word_chars": "characters in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside five-word runs that occur at least twice",
    "n_stutters": "words equal to the word before",
    "n_distinct_words": "different words",
    "n_marks": "ASCII punctuation characters",
    "n_mark_runs": "runs of two or more punctuation characters",
    "n_lone_marks": "words made of punctuation only",
    "n_capitals": "letters A-Z",
    "n_letters": "letters A-Z and a-z",
}


def _number(text: bytes, kind: bytes) -> int:
    return len(text) - len(text.translate(None, kind))


def counts(text: bytes | None) -> tuple[int, ...]:
    """The values of ``COUNTS``, in that order; all zero for a null text."""
    text = text or b""
    words = text.split()
    hashes = word_hashes(words)
    repeated = np.zeros(len(words) + 1, np.int64)
    if len(words) >= REPEAT_WORDS:
        _, group, size = np.unique(window_hashes(hashes, REPEAT_WORDS), return_inverse=True, return_counts=True)
        starts = np.flatnonzero(size[group] > 1)
        np.add.at(repeated, starts, 1)
        np.add.at(repeated, starts + REPEAT_WORDS, -1)
    lines = [line for line in text.split(b"\n") if line.strip(_SPACE)]
    in_words = b"".join(words)
    return (len(words), len(in_words.decode()), _number(text, SYMBOLS), len(lines) - len(set(lines)),
            int((np.cumsum(repeated) > 0).sum()), int((hashes[1:] == hashes[:-1]).sum()), len(np.unique(hashes)),
            _number(text, _MARKS), len(_MARK_RUN.findall(text)), len(_LONE_MARK.findall(text)),
            _number(text, _UPPER), _number(text, _LETTERS))


def _count_all(column: pa.Array) -> pa.Array:
    table = np.array([counts(text) for text in texts(column)], np.int64).reshape(-1, len(COUNTS))
    return pa.StructArray.from_arrays([pa.array(c) for c in np.ascontiguousarray(table.T)], list(COUNTS))


def text_counts(text: Column) -> Column:
    """The counts of each text as one struct column."""
    return F.arrow_udf(_count_all, "struct<" + ", ".join(f"{name}: long" for name in COUNTS) + ">")(text.cast("string"))
