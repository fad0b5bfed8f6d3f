"""Sketch queries against exact brute force, text cleaning, CSV round trip of odd rows."""

import math

from pyspark.sql import functions as F

from roomledger import reports
from roomledger.sources.ingest import read_csv, write_csv
from roomledger.sources.tables import SOURCE_SCHEMAS, read_source
from tests.conftest import sample


def test_distinct_reviewers_error_bounds(spark):
    src = sample("sf0.1")
    est = {r.listing_id: r.reviewers for r in reports.approx_distinct_reviewers(spark, src).collect()}
    exact = {r.listing_id: r.n for r in read_source(spark, src, "guest_reviews").groupBy("listing_id")
             .agg(F.countDistinct("reviewer_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    errs = [abs(est[k] - exact[k]) / max(exact[k], 1) for k in exact]
    assert all(est[k] == exact[k] for k in exact if exact[k] <= 100)
    assert max(errs) <= 0.2 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_price_quantile_ranks(spark):
    src = sample("sf0.01")
    got = reports.approx_price_quantiles(spark, src).toPandas().set_index("neighbourhood")
    cal = read_source(spark, src, "calendar_days").filter("available = 'f'")
    from roomledger.functions import price_full_amount
    from roomledger.plans.dims import listing_rows
    from roomledger.plans.warehouse import Warehouse
    hoods = listing_rows(Warehouse.shared(spark, src)).select(
        F.col("id").alias("listing_id"), F.col("neighbourhood_cleansed").alias("neighbourhood")).distinct()
    vals = (cal.select("listing_id", price_full_amount("price").alias("p")).filter("p is not null")
            .join(hoods, "listing_id").toPandas())
    for hood, g in vals.groupby("neighbourhood"):
        xs = sorted(g.p)
        n = len(xs)
        assert got.loc[hood, "n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got.loc[hood, col]
            lo, hi = xs.index(v) + 1, n - xs[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_top_reviewed(spark):
    src = sample("sf0.01")
    got = {r.listing_id: r.est_reviews for r in reports.approx_top_reviewed(spark, src).collect()}
    counts = read_source(spark, src, "guest_reviews").groupBy("listing_id").count().toPandas()
    exact = dict(zip(counts.listing_id, counts["count"]))
    n = sum(exact.values())
    assert len(got) == 10
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)
    tenth = sorted(exact.values(), reverse=True)[9]
    assert all(k in got for k, c in exact.items() if c > tenth + 0.002 * n)


def test_review_text_clean(spark):
    src = sample("odd")
    out = reports.review_text_clean(spark, src).toPandas()
    raw = read_source(spark, src, "guest_reviews").dropDuplicates(["id"]).toPandas().set_index("id")
    import re
    for r in out.itertuples(index=False):
        text = raw.loc[r.id, "comments"]
        want = None if text is None else re.sub(r"(?i)<br ?/>", "\n", text).strip() or None
        assert r.comments_clean == want
        assert (r.chars if not (isinstance(r.chars, float) and math.isnan(r.chars)) else None) == (
            None if want is None else len(want))


def test_csv_keeps_every_value(spark, scratch):
    # made-up review rows for the test: quotes, commas, line breaks, blanks, empty text, 'NA'
    rows = [(1, 10, "2025-01-01", 5, 'Ann "A"', 'Great, "quiet"\nplace  '), (1, 11, None, 6, "", ""),
            (2, 12, "01/02/2024", 7, None, None), (2, 13, "2024-02-02", 8, "NA", "NA"),
            (3, 14, "2024-02-03", 9, " lead", "crlf\r\nline 😀 日本")]
    df = spark.createDataFrame(rows, SOURCE_SCHEMAS["guest_reviews"])
    write_csv(df, f"{scratch}/csv")
    back = read_csv(spark, f"{scratch}/csv", SOURCE_SCHEMAS["guest_reviews"])
    assert sorted(back.collect()) == sorted(df.collect())
