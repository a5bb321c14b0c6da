"""Further analyses against their reference statements and on invented rows."""

import datetime as dt
import os
import random

import pytest

from compare import diff
from shopsnap.jobs import  versions
from shopsnap.operators.accounts import link_accounts
from shopsnap.operators.drivers import revenue_change_drivers
from shopsnap.operators.outages import api_outages
from shopsnap.operators.prices import suspicious_prices
from shopsnap.sources import versions as v


def test_misprints_stand_out_but_rises_do_not(spark):
    weeks = [dt.date(2024, 1, 7) + dt.timedelta(weeks=k) for k in range(12)]
    prices = {
        1: [10.0] * 5 + [100.0] + [10.0] * 6,  # a misprint
        2: [10.0 + 5 * k for k in range(12)],
        3: [10.0] * 6 + [30.0] * 6,
        4: [10.0] * 5 + [1000.0],  # too short to tell
        5: [1.0] + [10.0] * 11,
    }
    rows = [(p, d, x) for p, values in prices.items() for d, x in zip(weeks, values)]
    found = suspicious_prices(spark.createDataFrame(rows, "product_id int, snapshot_date date, price double"))
    assert {tuple(r) for r in found.collect()} == {(1, weeks[5], 100.0, 10.0, 0.0), (5, weeks[0], 1.0, 10.0, 0.0)}


def test_change_in_revenue_is_split_without_losing_a_cent(spark):
    rows = [  # category, month, product, units, revenue
        ("toys", "2024-01", 1, 3, 10.00), ("toys", "2024-01", 2, 1, 5.00), ("toys", "2024-03", 1, 2, 8.00),
        ("toys", "2024-03", 3, 1, 7.00), ("toys", "2024-04", 9, 1, None), (None, "2024-01", 4, 8, 0.04),
        (None, "2024-02", 4, 1, 0.00), ("once", "2024-01", 5, 1, 1.00),
    ]
    fact = spark.createDataFrame(rows, "category string, snapshot_month string, product_id int, quantity int, line_revenue double")
    assert {tuple(r) for r in revenue_change_drivers(fact).collect()} == {
        ("toys", "2024-03", 15.0, 15.0, 1.33, -3.33, 7.0, -5.0),  # 8 - 2 * 10 / 3
        (None, "2024-02", 0.0, 0.04, -0.01, -0.03, 0.0, 0.0),  # half a cent is rounded away from zero
    }


def test_outages_last_until_the_next_success(spark):
    day, d1, d2 = 86_400_000, dt.date(2024, 1, 7), dt.date(2024, 1, 14)
    ok, no = (200, "application/json", '[{"id": 1}]'), (503, None, None)
    calls = [  # domain, snapshot, time, response
        ("carts", d1, 5, no), ("carts", d1, 5, ok),  # its retry succeeds
        ("carts", d1, day - 2, no), ("carts", d2, day + 3, no), ("carts", d2, day + 3, no), ("carts", d1, 3 * day, ok),
        ("carts", d1, 4 * day, no), ("users", d1, 7, no), ("users", d1, 8, ok),
    ]
    rows = [(*c[:3], *c[3]) for c in calls]
    table = spark.createDataFrame(rows, "domain string, snapshot_date date, ingestion_ts long, status int, content_type string, body string")
    assert {tuple(r) for r in api_outages(table).collect()} == {
        ("carts", day - 2, 3 * day, 2 * day + 2, 2, 1), ("carts", 4 * day, None, None, 1, 0), ("users", 7, 8, 1, 1, 0),
    }


def test_accounts_are_linked_by_name_and_contact(spark):
    rng = random.Random(4)
    rows = [(k, "Ann", "Lee", f"a{k}@x", f"{k + 1}") for k in range(0, 40, 2)] + [(k, "ann ", "LEE", f"b{k}@x", f"{k}") for k in range(1, 40, 2)]
    rows += [(k, "Ann", "Lee", f"A{k - 99}@X ", None) for k in range(101, 140, 2)]  # one long chain
    rows += [(200, "Ann", "Lee", "other@x", ""), (201, "Bo", "Lee", "other@x", ""), (202, "Ann", None, "other@x", "1"), (203, None, None, None, None)]
    rows += [(300 + k, rng.choice("pqr"), "s", f"{rng.randrange(60)}@y", f"9{rng.randrange(60)}") for k in range(80)]
    clean = lambda x: (x or "").strip().lower()
    person = {r[0]: r[0] for r in rows}
    for a in rows:
        for b in rows:
            name = clean(a[1]) and clean(a[2]) and (clean(a[1]), clean(a[2])) == (clean(b[1]), clean(b[2]))
            if name and any(clean(a[i]) and clean(a[i]) == clean(b[i]) for i in (3, 4)):
                low, high = sorted((person[a[0]], person[b[0]]))
                person = {k: low if p == high else p for k, p in person.items()}
    table = spark.createDataFrame(rows, "account_id long, firstname string, lastname string, email string, phone string")
    sizes = [*person.values()]
    assert {tuple(r) for r in link_accounts(table).collect()} == {(k, p, sizes.count(p)) for k, p in person.items()}


def test_a_merge_is_saved_and_an_unknown_branch_is_not(spark, data_root):
    table = versions._stored(spark, os.path.join(data_root, "sf0.01"))
    when = dt.datetime(2024, 7, 1, 12, tzinfo=dt.timezone.utc)
    before = table.read().count()
    assert v.merge_branch(table, "nowhere", when).count() == 0 and table.read().count() == before
    merged = v.merge_branch(table, "price-trial", when).where("in_merged").drop("outcome", "in_merged")
    saved = v.read_branch(table.read(), "main").select(*merged.columns)
    assert saved.exceptAll(merged).isEmpty() and merged.exceptAll(saved).isEmpty()
    assert table.read().where("_version < 10").count() == before
