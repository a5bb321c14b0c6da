"""Accounts that belong to one person."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsnap.session import new_run_dir


def contact_keys(records: DataFrame) -> DataFrame:
    """``account_id`` and ``key``: each name of an account with each of its emails and phones.

    ``records`` has ``account_id``, ``firstname``, ``lastname``, ``email`` and ``phone``. Case and outer spaces don't count, and
    what is missing or empty makes no key. Two accounts are linked by a common key, so a shared name alone links nobody.
    """
    clean = lambda c: F.nullif(F.trim(F.lower(c)), F.lit(""))
    names = records.select("account_id", clean("firstname").alias("first"), clean("lastname").alias("last")).dropna().distinct()
    contacts = [records.select("account_id", F.lit(c).alias("kind"), clean(c).alias("value")).dropna() for c in ("email", "phone")]
    contacts = reduce(DataFrame.union, contacts).distinct()
    return names.join(contacts, "account_id").select("account_id", F.sha2(F.to_json(F.struct("first", "last", "kind", "value")), 256).alias("key"))


def link_accounts(records: DataFrame) -> DataFrame:
    """Per account: ``person_id``, the smallest account that it is linked to, directly or through others, and their number.

    Every account takes the smallest person among those that share a key with it, and then that person's
    own person, until nothing changes. The second step doubles the reach each time, so long chains take few rounds.
    """
    spark = records.sparkSession
    folder = new_run_dir(spark, "accounts")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    keys = contact_keys(records)
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    keys = stored(keys.join(shared, "key"), "keys")
    people = stored(records.select("account_id", F.col("account_id").alias("person_id")).distinct(), "people-0")
    turn = 0
    while True:
        turn += 1
        least = keys.join(people, "account_id").groupBy("key").agg(F.min("person_id").alias("person_id"))
        near = keys.join(least, "key").groupBy("account_id").agg(F.min("person_id").alias("near"))
        moved = people.join(near, "account_id", "left").select(
            "account_id", F.least("person_id", "near").alias("person_id"), F.col("person_id").alias("before"))
        # Whoever an account used to follow may have found a smaller one, and all others follow.
        leads = moved.groupBy(F.col("before").alias("_old")).agg(F.min("person_id").alias("_new"))
        moved = moved.join(leads, F.col("before") == F.col("_old")).select(
            "account_id", F.least("person_id", "_new").alias("person_id"), "before")
        moved = stored(moved, f"people-{turn}")
        people = moved.select("account_id", "person_id")
        if moved.where("person_id != before").isEmpty():
            break
    sizes = people.groupBy("person_id").agg(F.count("*").alias("n_accounts"))
    return people.join(sizes, "person_id").select("account_id", "person_id", "n_accounts")
