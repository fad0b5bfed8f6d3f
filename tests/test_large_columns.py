"""Long columns and long tables stay out of shuffles that do not need them."""

import glob

from pyspark.sql import functions as F

from roomledger.plans.erasure import erase_guests
from roomledger.plans.facts import build_booking_prep, distinct_reviews
from roomledger.plans.maintenance import append_new_reviews
from roomledger.plans.review_words import typical_words
from roomledger.plans.warehouse import Warehouse
from tests.conftest import sample


def _plan(df, kind="executedPlan"):
    return getattr(df._jdf.queryExecution(), kind)().toString()


def test_words_are_found_once_and_counted_for_each_place(spark):
    # Made-up reviews; listing 2 lies in two neighbourhoods.
    reviews = spark.createDataFrame([(1, "Quiet, quiet canal"), (1, "canal"), (2, "Canal<br/>tram"), (3, "tram"), (3, None)],
                                    "listing_id long, comments string")
    places = spark.createDataFrame([(1, "V", "North"), (2, "V", "North"), (2, "V", "South"), (3, "V", "South")],
                                   "listing_id long, city string, neighborhood string")
    words = typical_words(reviews, places, least=1, top=1)
    assert sorted(map(tuple, words.collect())) == [
        ("V", "North", "canal", 3, 3, 1.0, 1), ("V", "North", "quiet", 1, 1, 1.0, 1), ("V", "South", "tram", 2, 2, 1.0, 1)]
    assert _plan(words, "optimizedPlan").count("regexp_extract_all") == 1


def test_new_reviews_are_staged_without_comments(spark, scratch):
    wh = Warehouse(spark, sample("sf0.001"), scratch)
    assert append_new_reviews(wh, distinct_reviews(wh), f"{scratch}/fact") > 0
    staged, = glob.glob(f"{scratch.removeprefix('file:')}/_stage/review_run-*")
    assert "comments" not in spark.read.parquet(staged).columns


def test_booking_preparation_does_not_aggregate_after_joining_the_calendar(spark, scratch):
    prep = build_booking_prep(Warehouse(spark, sample("sf0.001"), scratch))
    plan = _plan(prep, "optimizedPlan")
    assert plan.index("Join") < plan.index("Aggregate")
    assert prep.count() == prep.distinct().count() > 0


def test_reviews_are_not_shuffled_to_find_erased_guests(spark, scratch, monkeypatch):
    wh = Warehouse(spark, sample("sf0.01"), scratch)
    plans, write = {}, wh.write_aside

    def watched(name, df):
        plans[name] = _plan(df)
        return write(name, df)

    guests = wh.source("guest_reviews").where(F.col("reviewer_id") % 100 == 0)
    for name in ("reviews", "quarantined_reviews", "reviewer_dim", "review_fact"):
        wh.table(name)
    monkeypatch.setattr(wh, "write_aside", watched)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "8k")  # less than the reviews' ids take, more than those of the guests who ask
    try:
        erase_guests(wh, guests)
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin" in plans["reviews"] and "SortMergeJoin" not in plans["reviews"]
    assert not glob.glob(f"{scratch.removeprefix('file:')}/_stage/asked-*")
