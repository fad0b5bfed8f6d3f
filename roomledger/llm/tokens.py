"""Token ids of whole texts by a tokenizer file.

Plain byte-level byte-pair tokenizers run in the ``tiktoken`` library, which gives the same ids in a fraction of the
time.  For others each distinct word is encoded once per worker: encoding a text costs far more than looking its words up.  A text is cut before white space that follows a visible
character; the byte-pair tokenizers this serves never join the two sides of such a cut, so the ids of the pieces are
the ids of the text.  Texts for which that is in doubt, because they hold one of the tokenizer's own special strings or
a rare white-space character, are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
import struct
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

_PIECE = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
_RARE = re.compile("[\\x00\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]")
_MORE_THAN_SINGLE_SPACES = ("  ", "\n\n", " \n", "\n ", "\t", "\r", "\v", "\f")
_MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
# Letters that stay one letter when a tokenizer normalises them; a dotted capital I, for one, does not.
_PLAIN = frozenset("".join(chr(c) for c in range(0x180) if chr(c).isalnum() and chr(c) not in "ªº²³¹¼½¾İ"))
_LONGEST_KEPT = 64


class TextEncoder:
    def __init__(self, path: str, max_pieces: int = 700_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already fill the cores
        self._tokenizer = Tokenizer.from_file(path)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._max_pieces = max_pieces
        self._ids: dict[str, bytes] = {}
        # Some tokenizers give white space no ids, or lower-case texts; then fewer different pieces need encoding.
        self._skips_space, self._ignores_case = not self._encode([" \n"])[0], len(set(self._encode(["Az", "az"]))) == 1

    def _pieces(self, text: str) -> list[str] | None:
        """The text cut before white space; None if it must stay whole."""
        if _RARE.search(text) or any(special in text for special in self._special):
            return None
        if self._skips_space:
            return text.split()
        if any(run in text for run in _MORE_THAN_SINGLE_SPACES):
            return _PIECE.findall(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")  # much faster than a pattern

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in (x.ids for x in found)]

    def _learn(self, pieces: set[str]) -> None:
        """Add the ids of pieces; punctuation that ends a word is a token of its own, so the word may be known."""
        known, parts, marked = self._ids, set(), []
        for piece in pieces:
            word = piece.rstrip(_MARKS)
            if len(word) < len(piece) and word[-1:] in _PLAIN:
                marks = piece[len(word):]
                marked.append((piece, word, marks))
                parts.add(marks)
                parts.add(word)
            else:
                parts.add(piece)
        new = [part for part in parts if part not in known]
        known.update(zip(new, self._encode(new), strict=True))
        for piece, word, marks in marked:
            known[piece] = known[word] + known[marks]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text; none for a null text."""
        if len(self._ids) > self._max_pieces:
            self._ids.clear()
        texts = [t or "" for t in texts]
        pieces = [self._pieces(t.encode().lower().decode() if self._ignores_case else t) for t in texts]
        ids = [self._encode([text]) if row is None else list(map(self._ids.get, row))
               for text, row in zip(texts, pieces, strict=True)]
        gaps = [[i for i, x in enumerate(found) if x is None] if None in found else () for found in ids]
        new = {row[i] for row, gap in zip(pieces, gaps, strict=True) for i in gap}
        self._learn(new)
        for row, found, gap in zip(pieces, ids, gaps, strict=True):
            for i in gap:
                found[i] = self._ids[row[i]]
        for piece in new:
            if len(piece) > _LONGEST_KEPT:
                del self._ids[piece]
        return list(map(b"".join, ids))


# How byte-level tokenizers cut a text into words.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: itself where visible, else one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def byte_ranks(path: str) -> dict[bytes, int] | None:
    """The vocabulary by byte strings, if merging pairs in the order of their ids is all the tokenizer does."""
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    model, words = config["model"], config["pre_tokenizer"] or {}
    plain = (model["type"] == "BPE" and not config["normalizer"] and words.get("type") == "ByteLevel" and words.get("use_regex", True)
             and not words.get("add_prefix_space") and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")))
    if not plain:
        return None
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    special = {t["content"] for t in config["added_tokens"]}
    byte_of = _byte_of()
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in model["vocab"].items() if token not in special}
    return ranks if merged == sorted(merged) and all(bytes([b]) in ranks for b in range(256)) else None


class ByteTextEncoder(TextEncoder):
    """For tokenizers that ``byte_ranks`` accepts; rare characters and special strings are left to the tokenizer itself."""

    def __init__(self, path: str, ranks: dict[bytes, int]):
        super().__init__(path)
        self._fast = tiktoken.Encoding("file", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str | None]) -> list[bytes]:
        return [self._encode([t])[0] if _RARE.search(t) or any(special in t for special in self._special)
                else self._fast.encode_to_numpy(t, disallowed_special=()).astype("<u4").tobytes() for t in (t or "" for t in texts)]


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for this file; it outlives a task, so later tasks find the words of earlier ones."""
    ranks = byte_ranks(path)
    return ByteTextEncoder(path, ranks) if ranks else TextEncoder(path)
