"""Texts that are numbers to a parser but not to a reader; made up for the test."""

from shopsnap.functions.text import plain_number


def test_only_plain_numbers_are_read(spark):
    cases = {"1.5": 1.5, " -0 ": 0.0, "+.5": 0.5, "7.": 7.0, "1e2": 100.0, "1.5d": None, "2f": None, "0x1p3": None,
             "NaN": None, "Infinity": None, "-inf": None, "n/a": None, "": None, "1 2": None, None: None}
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", plain_number("t").alias("n"))
    assert {r.t: r.n for r in rows.collect()} == cases


def test_tables_of_one_feed_need_no_other(spark, tmp_path):
    import feeds
    from shopsnap.jobs import builds

    for domain, job, table in (("products", builds.gold_dim_products, "product_feed"), ("users", builds.gold_dim_users, "user_feed"),
                               ("products", builds.gold_product_price_history, "product_feed")):
        folder = tmp_path / job.__name__
        feeds.golden(spark)[domain].write.parquet(str(folder / f"{table}.parquet"))
        assert job(spark, str(folder)).count() > 0
