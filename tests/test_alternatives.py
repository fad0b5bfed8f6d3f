"""Listings recommended by shared guests, with busy and ordinary guests."""

import random
from collections import defaultdict

import pytest

from roomledger.plans.alternatives import most_shared_guests


def _expected(visits, top):
    guests = defaultdict(set)
    for listing, guest in visits:
        guests[listing].add(guest)
    out = set()
    for one in guests:
        found = [(len(guests[one] & guests[o]), len(guests[one] | guests[o]), o) for o in guests if o != one and guests[one] & guests[o]]
        for shared, either, o in found:
            ranking = 1 + sum(s * either > shared * e for s, e, _ in found)
            if ranking <= top:
                out.add((one, o, shared, shared / either, ranking))
    return out


@pytest.mark.parametrize("many", [1, 4, 1000])
def test_result_does_not_depend_on_who_counts_as_busy(spark, scratch, many):
    draw = random.Random(5)
    visits = {(draw.randrange(60), int(draw.paretovariate(0.6)) % 90) for _ in range(260)}
    visits |= {(listing, 1000) for listing in range(0, 90)} | {(listing, 1001) for listing in range(40, 75)} | {(500, 7777)}
    rows = spark.createDataFrame(sorted(visits), "listing_id long, reviewer_id long")
    found = most_shared_guests(rows, scratch, top=5, many=many)
    assert {tuple(r) for r in found.collect()} == _expected(visits, 5)


def test_no_visits(spark, scratch):
    assert most_shared_guests(spark.createDataFrame([], "listing_id long, reviewer_id long"), scratch).isEmpty()
