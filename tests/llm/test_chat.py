"""Conversations come back from their formatted text exactly."""

from __future__ import annotations

import random

from roomledger.llm.chat import format_conversations, loss_texts, parsed_turns

# Made-up chat turns of the template's own marks, whole and in parts, with and without escapes.
PARTS = ["<|im_start|>", "<|im_end|>", "<\\|im_end|>", "<\\\\|im_start|>", "<|", "|>", "<", "\\", "|", "\n", "\\n", "assistant", "user", " ", "é\U0001f600", "$1"]


def _conversations(rng: random.Random) -> dict[int, list[tuple]]:
    def text():
        return "".join(rng.choice(PARTS) for _ in range(rng.randrange(0, 8)))
    return {c: [(t, rng.choice(["user", "assistant", "assistant", "system", text()]), text()) for t in range(rng.randrange(1, 7))] for c in range(400)}


def test_turns_and_learned_texts_come_back(spark):
    said = _conversations(random.Random(11))
    rows = [(c, t, role, text, "clash") for c, turns in said.items() for t, role, text in turns]
    random.Random(12).shuffle(rows)
    formatted = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, piece string"))
    found = {r.conv_id: r for r in formatted.select("*", parsed_turns(formatted.conversation).alias("turns"),
                                                    loss_texts(formatted.conversation, formatted.loss_spans).alias("learned")).collect()}
    assert found.keys() == said.keys()
    for conv_id, turns in said.items():
        assert [tuple(t) for t in found[conv_id].turns] == [(role, text) for _, role, text in turns]
        assert found[conv_id].learned == [text for _, role, text in turns if role == "assistant"]
        assert found[conv_id].n_turns == len(turns)


def test_ordinary_turns_are_not_changed(spark):
    turns = spark.createDataFrame([(1, 2, "assistant", "a < b | c"), (1, 1, "user", "hi\nthere")], "conv_id long, turn int, role string, text string")
    assert format_conversations(turns).first().conversation == "<|im_start|>user\nhi\nthere<|im_end|>\n<|im_start|>assistant\na < b | c<|im_end|>\n"


def test_missing_values_have_a_place(spark):
    rows = [(1, None, None, None), (1, 1, "assistant", None), (1, 1, "assistant", None), (None, 1, "user", "x"), (None, 2, "user", "y")]
    found = {r.conv_id: r for r in format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert found[1].n_turns == 3 and len(found[1].loss_spans) == 2 and found[None].n_turns == 2
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
