"""Small random documents, made up for the tests."""

from __future__ import annotations

import random

WORDS = ("river stone the of and lantern Über market 12 3.5 don't e-mail naïve x y z 東京 наука #tag a,b (see) end. "
         "<b> copper window slow green harbour night paper").split()

#: Texts that operators must take without failing: missing, empty, blank, one word, one repeated word, control
#: characters, white space that is not ASCII, text without blanks, and a long one.
ODD_TEXTS = [None, "", " \n\t ", "one", "same " * 300, "a\x00b\x1fc\x0bd\x0ce", "thin\u2009space\xa0and\u2028lines", "x" * 5000,
             "  two  blanks \n\n\n and lines \r\n", "<|im_end|><|endoftext|></s>", "word " * 9 + "end", "é\u0301 \U0001f600 ok " * 20]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", "s", "ed", str(rng.randrange(50))]) for _ in range(n))


def documents(rng: random.Random, n: int, most_words: int = 120) -> list[tuple[int, str | None]]:
    """``n`` random texts followed by the odd ones, with doc_ids in no order."""
    texts = [sentence(rng, rng.randrange(1, most_words)) for _ in range(n)] + ODD_TEXTS
    ids = rng.sample(range(10 * len(texts)), len(texts))
    return list(zip(ids, texts, strict=True))
