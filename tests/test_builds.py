"""Laws of the builds whose surrogate keys are open: dense 1..N keys, resolving
foreign keys, exactly-one matches, re-keying, whole runs, and the models."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from roomledger import reports
from roomledger.functions import price_full_amount
from roomledger.plans import inspection
from roomledger.plans.dims import listing_rows
from roomledger.plans.warehouse import Warehouse
from roomledger.sources.store import table_exists
from tests.conftest import sample

SRC = "sf0.01"

DIMENSIONS = [
    ("host_dim_build", "host_key", ["host_name", "host_is_superhost", "host_response_time"]),
    ("listing_dim_build", "listing_dim_id", None),
    ("reviewer_dim_build", "reviewer_dim_id", None),
    ("month_dim_build", "month_id", ["date_month", "date_year"]),
    ("property_available_build", "available_id",
     ["available", "minimum_nights", "maximum_nights", "instant_bookable"]),
    ("location_dim_build", "location_id", ["country", "city", "neighborhood"]),
]


@pytest.mark.parametrize("name,key,natural", DIMENSIONS)
def test_dense_keys_and_distinct_rows(spark, name, key, natural):
    df = getattr(reports, name)(spark, sample(SRC))
    keys = sorted(r[0] for r in df.select(key).collect())
    assert keys == list(range(1, len(keys) + 1))
    rest = [c for c in df.columns if c != key]
    assert df.select(*rest).distinct().count() == df.count()
    if natural:
        assert df.select(*natural).distinct().count() == df.count()


def test_booking_fact_keys_resolve(spark):
    wh = Warehouse.shared(spark, sample(SRC))
    fact = wh.table("booking_fact")
    for dim, key in [("host_dim", "host_key"), ("listing_dim", "listing_dim_id"), ("location_dim", "location_id"),
                     ("property_available", "available_id"), ("time_dim", "time_id")]:
        assert fact.join(wh.table(dim), key, "left_anti").count() == 0, dim
    assert fact.select("booking_id").distinct().count() == fact.count()


def test_null_safe_joins_match_once(spark):
    src = sample(SRC)
    hosts = reports.join_null_safe(spark, src)
    quads = listing_rows(Warehouse.shared(spark, src)).select(
        "id", "host_name", "host_is_superhost", "host_response_time").distinct().count()
    assert hosts.count() == quads and hosts.filter("host_key is null").count() == 0
    versions = reports.join_left_null_safe(spark, src)
    assert versions.count() == listing_rows(Warehouse.shared(spark, src)).count()
    assert versions.filter(~F.col("matched")).count() == 0
    stage = reports.property_stage(spark, src)
    assert stage.filter("available_id is null").count() == 0


def test_rekey_points_at_same_listing(spark):
    src = sample(SRC)
    wh = Warehouse(spark, src)
    old = wh.table("listing_dim").inputFiles()
    out = inspection.rekey_review_fact(wh)
    dim = wh.table("listing_dim")
    assert not set(old) & set(dim.inputFiles()) and not table_exists(spark, old[0])
    joined = out.join(dim.select(F.col("listing_dim_id").alias("new_listing_dim_id"),
                                 F.col("listing_id").alias("l2"), F.col("name").alias("n2"),
                                 F.col("price").alias("p2")), "new_listing_dim_id")
    assert joined.count() == out.count()
    assert joined.filter(~(F.col("listing_id") == F.col("l2")) | ~F.col("name").eqNullSafe(F.col("n2"))
                         | ~F.col("price").eqNullSafe(F.col("p2"))).count() == 0


def test_whole_runs(spark):
    src = sample("sf0.001")
    first = {r.table_name: r.rows for r in reports.warehouse_initial_load(spark, src).collect()}
    assert first["booking_fact"] == reports.booking_fact_build(spark, src).count()
    after = {r.table_name: r.rows for r in reports.warehouse_change_run(spark, src).collect()}
    late = reports.late_booking_load(spark, src).count()
    assert after["booking_fact"] == first["booking_fact"] + late
    assert after["listing_history"] == reports.listing_scd2_apply(spark, src).count()
    market = reports.market_worksheet(spark, src).toPandas()
    assert market.booked_days.sum() == reports.booking_fact_build(spark, src).filter("available = 'f'").count()


def _baseline_mae(rows: pd.DataFrame, label: str, groups: list[str]):
    train, test = rows[rows.id % 5 != 0], rows[rows.id % 5 == 0]
    if groups:
        means = train.groupby(groups)[label].mean()
        pred = test.apply(lambda r: means.get(tuple(r[g] for g in groups), train[label].mean()), axis=1)
    else:
        pred = train[label].mean()
    return (test[label] - pred).abs().mean()


def test_price_model_beats_group_means(spark):
    src = sample(SRC)
    out = reports.price_factor_model(spark, src).toPandas()
    rows = (listing_rows(Warehouse.shared(spark, src)).drop("source").distinct()
            .withColumn("price_full", price_full_amount("price")).filter("price_full is not null").toPandas())
    base = _baseline_mae(rows, "price_full", ["neighbourhood_cleansed", "room_type"])
    assert (out.price_full - out.predicted).abs().mean() <= 0.95 * base
    assert len(out) == (rows.id % 5 == 0).sum()


def test_rating_model_beats_mean(spark):
    src = sample(SRC)
    out = reports.review_score_model(spark, src).toPandas()
    rows = (listing_rows(Warehouse.shared(spark, src)).drop("source").distinct()
            .filter("review_scores_rating is not null").toPandas())
    held = out[out.review_scores_rating.notna()]
    assert (held.review_scores_rating - held.predicted).abs().mean() <= 0.95 * _baseline_mae(
        rows, "review_scores_rating", [])
    assert out.predicted.between(0, 100).all()
