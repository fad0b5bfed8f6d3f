"""Quality filtering by rules that vote, weighed by how reliable they prove to be.

Each rule says good, says bad, or abstains.  No rule rejects a document alone.  Expectation maximisation over all
documents estimates, without labels, how often each rule says good or bad about documents of either kind, and from
that each document's probability of being good.  Only the number of documents per combination of votes is needed: a
table whose size depends on the rules, not on the documents.

Texts that are too short or mostly repeat themselves are rejected before the vote.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.llm.scratch import Scratch
from roomledger.llm.text_stats import text_counts

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


@dataclass(frozen=True)
class Rule:
    """A share ``part / whole`` of two counts: above ``bad`` a vote for bad, below ``good`` one for good, between them
    or undefined an abstention."""
    part: str
    whole: str
    good: float
    bad: float

    def vote(self, stats: Column) -> Column:
        share = F.try_divide(stats[self.part], stats[self.whole])
        return F.when(share > self.bad, "-").when(share < self.good, "+").otherwise("0")


RULES = (
    Rule("n_symbols", "n_words", 0.05, 0.15),
    Rule("n_marks", "word_chars", 0.08, 0.16),
    Rule("n_mark_runs", "n_words", 0.05, 0.15),
    Rule("n_lone_marks", "n_words", 0.05, 0.15),
    Rule("n_capitals", "n_letters", 0.15, 0.3),
    Rule("n_stutters", "n_words", 0.05, 0.15),
    Rule("n_dup_lines", "n_words", 0.01, 0.03),
)


def base_failed(stats: Column) -> Column:
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"])


def good_probabilities(patterns: list[str], numbers: list[int], steps: int = 200) -> np.ndarray:
    """The probability of good for each combination of votes, of which ``numbers`` documents each were seen.

    Estimated are the share of good documents and, for each rule, how often it says bad about good and about bad
    documents when it votes; an abstention tells nothing.  The start takes rules to be mostly right, and each estimate
    keeps the weight of ten documents of it, so neither a rule that hardly votes nor a table without bad documents can
    turn good and bad around.
    """
    cast = np.array([[[v == "+", v == "-"] for v in p] for p in patterns], float).reshape(-1, len(RULES), 2)
    numbers = np.asarray(numbers, float)
    start = np.array([[0.98, 0.02], [0.6, 0.4]])
    chance, share = np.repeat(start[:, None], len(RULES), axis=1), np.array([0.8, 0.2])
    good = np.ones(len(patterns))
    for _ in range(steps):
        likely = np.log(share)[:, None] + np.einsum("krv,prv->kp", np.log(chance), cast)
        before, good = good, 1 / (1 + np.exp(np.clip(likely[1] - likely[0], -500, 500)))
        weights = np.stack([good, 1 - good]) * numbers
        chance = np.einsum("kp,prv->krv", weights, cast) + 10 * start[:, None]
        chance /= chance.sum(axis=2, keepdims=True)
        share = (weights.sum(axis=1) + [8, 2]) / (numbers.sum() + 10)
        if np.abs(good - before).max(initial=0) < 1e-6:
            break
    return good


def _rated(counted: DataFrame) -> DataFrame:
    """``counted(stats, ...)`` with the columns ``good``, the probability of being good, and ``kept``."""
    voted = counted.withColumn("votes", F.concat(*[rule.vote(F.col("stats")) for rule in RULES]))
    seen = voted.groupBy("votes").count().orderBy("votes").collect()  # at most 3 ** len(RULES) rows
    good = good_probabilities([r["votes"] for r in seen], [r["count"] for r in seen]).tolist()
    known = counted.sparkSession.createDataFrame([(r["votes"], g) for r, g in zip(seen, good, strict=True)],
                                                 "votes string, good double")
    return (voted.join(F.broadcast(known), "votes")
            .withColumn("kept", ~base_failed(F.col("stats")) & (F.col("good") >= 0.5)))


def rate_documents(documents: DataFrame) -> DataFrame:
    """``(doc_id, stats, votes, good, base_failed, kept)`` for each row of ``documents(doc_id, text, ...)``.

    ``stats`` holds the counts of ``text_stats``, ``votes`` one character per rule (``+`` good, ``-`` bad, ``0``
    abstains).  Null and empty texts have no words and fail the base rules.  Every row is rated, repeated ones too.
    """
    counted = Scratch(documents.sparkSession, "quality-rules").write(
        documents.select("doc_id", text_counts(F.col("text")).alias("stats")), "counts")
    return _rated(counted).select("doc_id", "stats", "votes", "good", base_failed(F.col("stats")).alias("base_failed"), "kept")


def good_documents(documents: DataFrame, scratch: Scratch | None = None) -> DataFrame:
    """The rows and columns of ``documents`` that the rules keep.

    Each text is counted once: the documents are written with their counts, of which the vote reads only the counts.
    """
    scratch = scratch or Scratch(documents.sparkSession, "quality-rules")
    counted = scratch.write(documents.select(F.struct("*").alias("document"), text_counts(F.col("text")).alias("stats")), "counted")
    return _rated(counted).where("kept").select("document.*")
