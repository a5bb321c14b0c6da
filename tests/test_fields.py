"""The inventory of fields on a hand-made payload; all records are invented."""

import datetime as dt

from shopsnap.operators.fields import field_inventory

BODY = """[{"id": 1, "Id": "x", "rating": {"rate": 4.5, "odd.name": null}, "products": [{"productId": 10}, [1.0]]},
           {"id": 10.0, "rating": null, "products": [], "new": {"deep": [[true]]}}]"""


def test_every_field_and_type_is_counted(spark):
    first, last = dt.date(2024, 1, 7), dt.date(2024, 2, 4)
    rows = [
        ("products", last, BODY), ("products", first, '[{"id": 3}]'), ("carts", first, '[{"products": [{"productId": "a"}]}]'),
        *(("users", first, odd) for odd in ('[{"id": 1}] tail', '[{"id": 1}],[{"id": 2}]', '{"id": 1}', '[{"id": 1}, 2]', "[]", "", "[{", None)),
    ]
    payloads = spark.createDataFrame(rows, "domain string, snapshot_date date, body string")
    got = {(r.domain, r.field, r.json_type): (r.n_values, r.first_snapshot, r.last_snapshot, r.in_bronze) for r in field_inventory(payloads).collect()}
    once = lambda known: (1, last, last, known)
    assert got == {
        ("products", "id", "number"): (3, first, last, True), ("products", "Id", "string"): once(False),
        ("products", "rating", "object"): once(True), ("products", "rating", "null"): once(True),
        ("products", "rating.rate", "number"): once(True), ("products", "rating.odd.name", "null"): once(False),
        ("products", "products", "array"): (2, last, last, False), ("products", "products[]", "object"): once(False),
        ("products", "products[]", "array"): once(False), ("products", "products[][]", "number"): once(False),
        ("products", "products[].productId", "number"): once(False), ("products", "new", "object"): once(False),
        ("products", "new.deep", "array"): once(False), ("products", "new.deep[]", "array"): once(False),
        ("products", "new.deep[][]", "boolean"): once(False),
        ("carts", "products", "array"): (1, first, first, True), ("carts", "products[]", "object"): (1, first, first, True),
        ("carts", "products[].productId", "string"): (1, first, first, True),
    }
    assert field_inventory(payloads.limit(0)).count() == 0
