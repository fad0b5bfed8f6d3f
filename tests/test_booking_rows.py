"""Both booking builds, row by row, against an independent SQL statement; keys are compared by what they point at."""

import pytest
from pyspark.sql import functions as F

from roomledger import reports
from roomledger.plans.facts import build_booking_prep, calendar_months, calendar_triples, facts_by_day, facts_by_month
from roomledger.plans.warehouse import Warehouse
from tests.conftest import sample
from tests.oracle import assert_same_rows, duck

PARTS = """
WITH lr AS (SELECT * FROM listings_a UNION ALL BY NAME SELECT * FROM listings_b),
profile AS (SELECT DISTINCT id, minimum_nights, maximum_nights, instant_bookable FROM lr),
host AS (SELECT DISTINCT id, host_name, host_is_superhost, host_response_time FROM lr),
place AS (
  SELECT DISTINCT id, country, coalesce(city, 'Veldhaven') AS city, neighbourhood_cleansed AS neighborhood FROM listings_a
  UNION ALL
  SELECT DISTINCT id, 'Castemar', 'Sarossa', neighbourhood_cleansed FROM listings_b),
version AS (
  SELECT DISTINCT id, name, property_type, room_type, TRY_CAST(nullif(regexp_extract(price, '([0-9]+)', 1), '') AS INTEGER) AS price,
         accommodates, amenities, description FROM lr),
cal AS (SELECT DISTINCT listing_id AS id, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, available FROM calendar_days
        WHERE regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL)
"""
FACT = PARTS + """
SELECT id AS listing_id, date, available, minimum_nights, maximum_nights, instant_bookable, host_name, host_is_superhost,
       host_response_time, country, city, neighborhood, price AS sale_total, name, description
FROM cal JOIN profile USING (id) JOIN host USING (id) JOIN place USING (id) JOIN version USING (id)
WHERE country IS NOT NULL AND city IS NOT NULL AND neighborhood IS NOT NULL
"""
PREPARED = PARTS + """
SELECT DISTINCT id AS listing_id, date, available, minimum_nights, maximum_nights, instant_bookable, country, city, neighborhood,
       host_name, host_is_superhost, host_response_time
FROM cal JOIN profile USING (id) JOIN host USING (id) JOIN place USING (id)
WHERE date IN (SELECT full_date FROM date_rows)
"""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_booking_fact(spark, folder):
    wh = Warehouse.shared(spark, sample(folder))
    versions = wh.table("listing_dim").select("listing_dim_id", "name", "description")
    expected = duck(sample(folder)).execute(FACT).df()
    facts = reports.booking_fact_build(spark, sample(folder)).select("booking_id", "sale_total")
    assert facts.count() == facts.select("booking_id").distinct().count() == len(expected)
    assert_same_rows(wh.table("booking_fact").join(versions, "listing_dim_id").select(*expected.columns), expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_booking_preparation(spark, folder):
    wh = Warehouse.shared(spark, sample(folder))
    rows = (reports.booking_prep_build(spark, sample(folder)).drop("host_name").join(wh.table("host_dim"), "host_key")
            .join(wh.table("property_available").drop("available"), "available_id").join(wh.table("time_dim").select("time_id", "date"), "time_id"))
    expected = duck(sample(folder)).execute(PREPARED).df()
    assert_same_rows(rows.select(*expected.columns), expected)


def test_a_month_of_a_listing_is_one_row_until_it_is_written(spark, scratch):
    # Made-up calendar: every day of 2024, twice, and a date that is none.
    days = spark.range(366).selectExpr("7L AS listing_id", "cast(date_add(date'2024-01-01', cast(id AS int)) AS string) AS date", "'f' AS available")
    calendar = days.union(days).union(days.limit(1).selectExpr("listing_id", "'2024-02-30'", "available"))
    calendar.write.parquet(f"{scratch}/calendar_days.parquet")
    wh = Warehouse(spark, scratch)
    assert sorted(str(r.date) for r in calendar_triples(wh).collect()) == sorted(r.date for r in days.collect())
    aggregated = [line for line in calendar_triples(wh)._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in line]
    assert len(aggregated) == 1 and "first_day" in aggregated[0] and calendar_months(wh).count() == 12


def test_stored_facts_become_months_and_days_again(spark):
    wh = Warehouse.shared(spark, sample("sf0.001"))
    built = wh.table("booking_fact")
    # Made-up ids that do not count up with the day, as facts loaded late have.
    late = built.where("day % 3 = 0").withColumn("booking_id", -F.xxhash64("booking_id", "date"))
    facts = built.unionByName(late)
    months = facts_by_month(facts)
    runs = built.selectExpr("booking_id - day").distinct().count()
    assert facts_by_month(built).count() == runs < built.count() / 10
    assert facts_by_day(months).select(*facts.columns).exceptAll(facts).isEmpty()
    assert facts.exceptAll(facts_by_day(months).select(*facts.columns)).isEmpty()
    plan = facts_by_day(months)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Sort [year")  # months are sorted, not days


def test_the_calendar_meets_the_listings_in_one_join(spark):
    wh = Warehouse.shared(spark, sample("sf0.001"))
    with wh.staging():
        plan = build_booking_prep(wh)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 2  # the other is with the days
