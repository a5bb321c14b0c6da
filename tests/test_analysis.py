"""Analyses against their reference statements, and on a few rows worked out by hand."""

import datetime as dt
import os

import pytest

from compare import diff
from shopsnap.operators.analysis import customer_cohorts, products_bought_together


def test_a_cart_counts_once_for_pairs_and_cohorts(spark):
    days = [dt.date(2024, 1, 7), dt.date(2024, 2, 4)]
    lines = [(1, 7, d, p, 2.5) for d in days for p in (10, 11)] + [(2, 7, days[1], 10, None), (3, 8, days[1], 12, 4.0)]
    fact = spark.createDataFrame(lines, "cart_id int, user_id int, snapshot_date date, product_id int, line_revenue double")
    assert [tuple(r) for r in products_bought_together(fact).collect()] == [(10, 11, 1, 2, 1, 1 / 3, 0.5, 1.0, 1.5)]
    assert sorted(tuple(r) for r in customer_cohorts(fact).collect()) == [
        ("2024-01", "2024-01", 1, 1, 5.0, 1, 1.0),
        ("2024-01", "2024-02", 1, 1, None, 1, 1.0),
        ("2024-02", "2024-02", 1, 1, 4.0, 1, 1.0),
    ]
