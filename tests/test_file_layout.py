"""How many files the warehouse and the landing flow write."""

import datetime as dt
import os
from pathlib import Path

from shopsnap.jobs.common import Layers
from shopsnap.operators.latest import GROUPS_PER_PARTITION
from shopsnap.sources.tables import Warehouse


def test_partitions_are_not_scattered_over_all_tasks(spark, data_root, tmp_path):
    users = Layers(spark, os.path.join(data_root, "sf0.01")).silver_users
    warehouse = Warehouse(spark, str(tmp_path))
    for _ in range(2):  # a first write, then a merge
        warehouse.upsert(users.repartition(6), "silver", "users")
        folders = list(Path(warehouse.path("silver", "users")).glob("snapshot_date=*"))
        assert len(folders) > 20 and all(len(list(f.glob("*.parquet"))) == 1 for f in folders)
    assert warehouse.read("silver", "users").count() == users.count()


def test_a_layer_is_written_from_the_shuffle_that_finds_its_latest_rows(spark, data_root, tmp_path):
    warehouse, layers = Warehouse(spark, str(tmp_path)), Layers(spark, os.path.join(data_root, "sf0.01"))
    for layer, name, rows in (("bronze", "carts_raw", layers.bronze("carts")), ("silver", "carts", layers.silver_carts)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
        write = warehouse.insert_only if layer == "bronze" else warehouse.upsert
        write(rows, layer, name, dealt=True)
        folders = list(Path(warehouse.path(layer, name)).glob("snapshot_date=*"))
        assert len(folders) > 20 and all(len(list(f.glob("*.parquet"))) <= GROUPS_PER_PARTITION for f in folders)
