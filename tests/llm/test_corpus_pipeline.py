"""The whole pipeline on a small folder of made-up documents."""

import random

import corpus_pipeline
from roomledger.session import checkpoint_dir
from tests.llm.made_up import sentence


def files_of_stages(spark):
    """How many files the stages' own tables have under the checkpoint folder."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_dir(spark)}/roomledger/*")
    system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    found = [f.getPath() for f in system.globStatus(folder) if f.getPath().getName().startswith(("near-dup", "decontam", "packing"))]
    return sum(system.getContentSummary(path).getFileCount() for path in found)


def test_pipeline_packs_what_the_stages_leave_and_cleans_up(spark, scratch):
    rng = random.Random(8)
    item = sentence(rng, 30)
    good = [(i, " ".join(f"the {sentence(rng, 6)} of a {sentence(rng, 4)}." for _ in range(12)), "en", "web", 1) for i in range(60)]
    documents = good + [(100, good[0][1], "en", "web", 1), (101, good[1][1] + " " + item, "en", "web", 1), (102, "x", "en", "web", 1), (103, None, None, None, None)]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("b", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    labels = [(i, int(i < 60)) for i, *_ in documents]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")

    before = files_of_stages(spark)
    pieces = corpus_pipeline.run(spark, scratch)
    packed = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert packed and packed <= set(range(60))  # neither the copy, nor the one with benchmark text, nor the junk
    assert pieces.agg({"length": "sum"}).first()[0] == sum(r.doc_tokens for r in pieces.select("doc_id", "doc_tokens").distinct().collect())
    assert files_of_stages(spark) == before
