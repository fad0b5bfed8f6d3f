"""From raw documents to packed training sequences, one written table per stage.

Each stage takes the documents its predecessor left and returns those that remain, with all their columns; the last
returns the packed pieces.  Stages are written before the next one starts, so a stopped run loses one stage at most.
What a stage has gathered for its output is deleted when the next one begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomledger.llm.decontamination import without_benchmark_text
from roomledger.llm.jobs import read, tokenizer_file
from roomledger.llm.near_duplicates import without_near_duplicates
from roomledger.llm.packing import pack
from roomledger.llm.quality_model import well_written
from roomledger.llm.quality_rules import good_documents
from roomledger.llm.scratch import Scratch


_open: list[Scratch] = []


def _clear() -> None:
    """Delete the tables of the stage before, whose output is written."""
    while _open:
        _open.pop().keep()


def _tables(spark: SparkSession, stage: str) -> Scratch:
    """A place for a stage's tables; those of the stage before go."""
    _clear()
    _open.append(Scratch(spark, stage))
    return _open[-1]


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the voting rules find good."""
    return good_documents(docs, _tables(spark, "quality-rules"))


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier finds good; it learns from all labelled documents of the source."""
    _clear()
    return well_written(docs, read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs, _tables(spark, "near-duplicates"))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_benchmark_text(docs, read(spark, sf_dir, "benchmark"), _tables(spark, "decontamination"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents' token ids as pieces of sequences of 1024."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"), scratch=_tables(spark, "packing"))


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` of the folder."""
    scratch = Scratch(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.write(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        scratch.keep(docs)
    _clear()
    return docs
