"""A saved warehouse outlives its session; re-keying and maintenance go on where they stopped."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roomledger import reports
from roomledger.plans import maintenance, rekeying
from roomledger.plans.warehouse import Warehouse
from tests.conftest import sample


def _per_version(wh):
    return sorted(map(str, rekeying.facts_per_version(wh).collect()))


def test_reopened_tables_are_the_stored_ones(spark):
    src = sample("sf0.001")
    found = {r.table_name: r.rows for r in reports.warehouse_reopen(spark, src).collect()}
    shared = Warehouse.shared(spark, src)
    assert found == {name: shared.table(name).count() for name in maintenance.STORED_TABLES}


def test_a_root_without_a_saved_warehouse_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        Warehouse.open(spark, f"{scratch}/nothing")


def test_swapped_keys_keep_every_fact_on_its_version(spark, monkeypatch):
    wh = Warehouse(spark, sample("sf0.001"))
    before, old_keys = _per_version(wh), {r[0]: r[1:] for r in wh.table("listing_dim").collect()}
    old_folder = wh.folders("listing_dim")[0]
    wh.save()

    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(Warehouse, "replace", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        rekeying.swap_listing_keys(wh)
    assert _per_version(Warehouse.open(spark, wh.root)) == before

    rekeying.swap_listing_keys(wh)
    later = Warehouse.open(spark, wh.root)
    assert _per_version(later) == before
    new_keys = {r[0]: r[1:] for r in later.table("listing_dim").collect()}
    assert sorted(map(str, new_keys.values())) == sorted(map(str, old_keys.values())) and new_keys != old_keys
    assert later.table("booking_fact").join(later.table("listing_dim"), "listing_dim_id", "left_anti").isEmpty()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(old_folder)


def test_change_run_loads_late_bookings_once(spark, scratch, monkeypatch):
    src, root = sample("sf0.001"), f"{scratch}/change-run"
    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(maintenance, "load_late_bookings", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        reports.warehouse_change_run(spark, src, root)
    first = {r.table_name: r.rows for r in reports.warehouse_change_run(spark, src, root).collect()}
    assert first == {r.table_name: r.rows for r in reports.warehouse_change_run(spark, src, root).collect()}
    assert first == {r.table_name: r.rows for r in reports.warehouse_change_run(spark, src).collect()}


def test_calendar_refresh(spark):
    day, kind = dt.date(2025, 6, 1), "listing_id long, date date, available string"
    stored = spark.createDataFrame([(1, day, "t"), (2, day, "f"), (3, day, "t"), (3, day, "f"), (4, day, None), (5, day, "t")], kind)
    scrape = spark.createDataFrame([(1, day, "f"), (2, day, "t"), (3, day, "f"), (6, day, "f")], kind)
    after = maintenance.refresh_calendar(stored, scrape)
    assert {(r.listing_id, r.available, r.change) for r in after.collect()} == {
        (1, "f", "booked"), (2, "t", "cancelled"), (3, "f", "same"), (4, None, "same"), (5, "t", "same"), (6, "f", "booked")}
    again = maintenance.refresh_calendar(after.drop("change"), scrape)
    assert {r.change for r in again.collect()} == {"same"} and again.count() == after.count()


def test_days_carry_a_valid_version(spark):
    src = sample("sf0.001")
    rows = reports.booking_fact_history(spark, src)
    history = reports.listing_scd2_apply(spark, src).toPandas()
    days = maintenance.stored_calendar(Warehouse.shared(spark, src)).toPandas()
    pairs = days.merge(history, on="listing_id")
    expected = pairs[(pairs.effective_date <= pairs.date) & (pairs.date <= pairs.expire_date)]
    assert rows.count() == len(expected) > 0
    assert rows.agg(F.sum("sale_total")).first()[0] == expected.price.sum()


def test_neighbourhoods_in_a_range_of_booked_days(spark):
    src = sample("sf0.01")
    whole = {r.neighborhood: r for r in reports.neighborhood_bookings_reviews(spark, src).collect()}
    middle = sorted(r.booked_facts for r in whole.values())[len(whole) // 2]
    some = reports.neighborhoods_in_range(spark, src, low=middle, high=None).collect()
    assert some and {r.neighborhood: r for r in some} == {n: r for n, r in whole.items() if r.booked_facts >= middle}
