"""The operators applied to a folder of tables, each a function of ``(spark, source_dir)``.

The folder holds ``documents(doc_id, text, ...)``, ``pages(page_id, url, html)``, ``benchmark(item_id, text)`` and
``labels(doc_id, quality)`` and ``embeddings(vec_id, embedding, label)`` as Parquet.  Tokenizer files are looked up in the folder that TOKENIZER_DIR names, which
every executor needs under the same path.  Results carry checksums of what the operators produce, so that two runs,
or a run and its source, can be compared without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomledger.llm.chat import loss_texts, parsed_turns
from roomledger.llm.decontamination import benchmark_overlap
from roomledger.llm.hard_negatives import mine_hard_negatives
from roomledger.llm.license_scan import scan_licenses
from roomledger.llm.near_duplicates import near_duplicates
from roomledger.llm.packing import ID_BYTES, pack
from roomledger.llm.quality_model import score_quality
from roomledger.llm.quality_rules import rate_documents
from roomledger.llm.repeated_passages import cut_repeated_passages
from roomledger.llm.token_files import read_token_files, write_token_files
from roomledger.llm.url_rules import judge_urls
from roomledger.llm.web_archive import read_records, write_archives
from roomledger.llm.whitening import whiten
from roomledger.session import warehouse_root

#: Host, path and verdict of each URL rule.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
ARCHIVE_DATE = "2025-01-01T00:00:00Z"


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document lies in sequences of 1024 tokens, with a checksum of the ids of each piece."""
    pieces = pack(read(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), length=1024, end_id=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The component of near duplicates of each document, and the one document of each that is kept."""
    return near_duplicates(read(spark, source_dir, "documents"))


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """The URL rule that decides on each page, and its verdict."""
    pages = read(spark, source_dir, "pages").select("page_id", "url")
    judged = judge_urls(pages, spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))
    return (pages.join(judged.withColumnRenamed("url", "judged_url"), F.col("url").eqNullSafe(F.col("judged_url")))
            .select("page_id", "host", "path", "rule", "verdict"))


def tokenized_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents' ids to token files, read them back, and tell where each document lies in them."""
    files = write_token_files(read(spark, source_dir, "documents"), warehouse_root(spark, "token-files"),
                              tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_files(files).select("doc_id", "start", F.expr(f"octet_length(ids) div {ID_BYTES}").cast("long").alias("n_tokens"),
                                          F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records read back."""
    index = write_archives(read(spark, source_dir, "pages"), warehouse_root(spark, "web-archives"), ARCHIVE_DATE)
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences each document names."""
    return scan_licenses(read(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, rule votes and verdict for each document."""
    rated = rate_documents(read(spark, source_dir, "documents"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return rated.select("doc_id", *[f"stats.{name}" for name in counts], "base_failed", "kept", "votes", "good")


def document_quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality classifier's score of each document."""
    return score_quality(read(spark, source_dir, "documents"), read(spark, source_dir, "labels"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say, read back from their texts: digests of all turns and of the learned parts."""
    turns = F.transform(parsed_turns(F.col("conversation")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join(loss_texts(F.col("conversation"), F.col("loss_spans")), "")
    return (formatted.select("conv_id", "conversation", turns.alias("turns"), learned.alias("learned"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("conversation").cast("long").alias("formatted_chars")))


def benchmark_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much benchmark text each document holds, and of which items."""
    found = benchmark_overlap(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def whole_vectors(embeddings: DataFrame, scale: int, shift: int = 0) -> DataFrame:
    """``embeddings`` whose entries are all finite, with ``vector``: each entry times ``scale``, rounded down, plus ``shift``."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return embeddings.where(finite).withColumn("vector", F.transform(vector, lambda x: F.floor(x * scale) + shift))


def hard_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; every seventh has its label moved on by one, as label noise."""
    rows = whole_vectors(read(spark, source_dir, "embeddings"), 256)
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(rows.select("vec_id", label.alias("label"), "vector"), every=50)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each embedding's first 32 whitened coordinates, one row each.

    The shift by a million puts the vectors far from zero, where sums with rounding errors would go wrong.
    ``deviation`` is null where it exceeds a long.
    """
    found = whiten(whole_vectors(read(spark, source_dir, "embeddings"), 64, 1_000_000), components=32)
    return (found.select("*", F.posexplode("whitened").alias("at", "coordinate"))
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", F.expr("try_cast(deviation AS long)").alias("deviation"),
                    F.col("coordinate").alias("whitened"), F.get("explained", F.col("at")).alias("explained"), "identity_error"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document lie in passages that occur elsewhere too, and a digest of the words left."""
    return cut_repeated_passages(read(spark, source_dir, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
