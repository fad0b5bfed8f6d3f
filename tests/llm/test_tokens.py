"""Ids put together from known words equal the ids of the whole text."""

from __future__ import annotations

import random
import struct

import pytest
from tokenizers import Tokenizer

from roomledger.llm.tokens import ByteTextEncoder, TextEncoder, text_encoder
from tests.llm.made_up import ODD_TEXTS, sentence

MARKS = ["'s", "'", "''", "...", "!?", "-", "--", "_", "__x", "«", "»", "’s", "\"", "(", ")", "1.5", "1,000", "$", "%", "#", "@", "/", "\\",
         "~", "n't", "'LL", "İ", "ß", "\u200b", "\ufeff", "\u00ad", "क्षि", "ก็", "e\u0301", "①", "½", "\n", "\n\n", "\t", "  ", "\r\n", " \n "]


@pytest.mark.parametrize(("name", "encoder"), [("byte_bpe_50k.json", TextEncoder), ("word_bpe_49k.json", TextEncoder), ("byte_bpe_50k.json", text_encoder)])
def test_ids_equal_those_of_the_whole_text(tokenizer_dir, name, encoder):
    rng = random.Random(2)
    texts = ODD_TEXTS + [sentence(rng, 40) for _ in range(50)]
    for _ in range(1500):  # words and marks run together in every order
        texts.append("".join(rng.choice([rng.choice(MARKS), sentence(rng, 1), " "]) for _ in range(rng.randrange(1, 14))))
    texts += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(0x250), rng.randrange(0x3000, 0xD000)])) for _ in range(30)) for _ in range(500)]
    tokenizer, encoder = Tokenizer.from_file(f"{tokenizer_dir}/{name}"), encoder(f"{tokenizer_dir}/{name}")
    encoder._max_pieces = 500  # so that words are forgotten on the way
    for at in range(0, len(texts), 100):
        part = texts[at:at + 100]
        for text, ids in zip(part, encoder.encode(part), strict=True):
            assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_only_plain_byte_level_tokenizers_take_the_fast_path(tokenizer_dir):
    assert isinstance(text_encoder(f"{tokenizer_dir}/byte_bpe_50k.json"), ByteTextEncoder)
    assert not isinstance(text_encoder(f"{tokenizer_dir}/word_bpe_49k.json"), ByteTextEncoder)
