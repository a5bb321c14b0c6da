"""Small hand-built feeds for tests.

All records, names and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from shopsnap.schemas import DOMAINS

ROOT = "s3a://raw-zone/shopfeed"


def key(domain: str, snapshot: str, hour: int = 6, seq: int = 0) -> str:
    day = dt.datetime.fromisoformat(snapshot).replace(tzinfo=dt.timezone.utc)
    ms = int((day + dt.timedelta(hours=hour)).timestamp() * 1000) + seq
    return f"{ROOT}/{domain}/snapshot_date={snapshot}/ingestion_ts={ms}/{domain}_{snapshot}_{ms}.json"


def product(pid, price, category, snapshot, hour=6, title=None, rate=4.0):
    return (pid, title or f"Item {pid}", price, category, "desc", f"img/{pid}.jpg", (rate, 10),
            key("products", snapshot, hour))


def user(uid, zipcode, snapshot, first="ann", last="lee"):
    return (uid, f"u{uid}@mail.example", f"user{uid}", "555", (first, last),
            (" city one ", "Main St", 1, zipcode, ("1.5", "-2.5")), key("users", snapshot))


def cart(cid, uid, snapshot, lines, date="2024-01-05T00:00:00.000Z", hour=6):
    return (cid, uid, date, [(p, q) for p, q in lines] if lines is not None else None,
            key("carts", snapshot, hour))


def frame(spark, domain, rows):
    ddl = DOMAINS[domain].fields_ddl + ", source_path STRING"
    return spark.createDataFrame(rows, ddl)


# The golden case: three snapshots with no February.  Product 1 is in books,
# 2 in games, 3 in toys.
GOLDEN_PRODUCTS = [
    product(1, 19.99, "Books", "2024-01-07"),
    product(1, 20.00, "books", "2024-01-07", hour=7),
    product(2, 100.00, "games", "2024-01-07"),
    product(3, -1.0, "toys", "2024-01-07"),
    product(1, 22.00, "books", "2024-01-21"),
    product(1, 25.20, " BOOKS ", "2024-03-03"),
    product(2, 80.00, "games", "2024-03-03"),
]
GOLDEN_USERS = [
    user(1, "12345", "2024-01-07"),
    user(2, "X0000", "2024-01-07"),
    user(1, "12345", "2024-01-21"),
    user(1, "94000", "2024-03-03"),
]
GOLDEN_CARTS = [
    cart(10, 1, "2024-01-07", [(1, 2), (2, 1)]),
    cart(10, 1, "2024-01-21", [(1, 2), (2, 1)]),
    cart(11, 2, "2024-03-03", [(1, 1), (3, 4), (2, 0)]),
    cart(12, 1, "2024-03-03", []),
]


def golden(spark):
    return {
        "products": frame(spark, "products", GOLDEN_PRODUCTS),
        "users": frame(spark, "users", GOLDEN_USERS),
        "carts": frame(spark, "carts", GOLDEN_CARTS),
    }
