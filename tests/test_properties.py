"""Properties of the build and of its physical plans."""

import datetime as dt
import os
import tempfile
from hypothesis import strategies as st

from feeds import frame, product
from shopsnap.jobs.common import Layers
from shopsnap.operators.bronze import bronze_records
from shopsnap.sources.tables import Warehouse
from shopsnap.sources.versions import VersionedTable, read_at_version

NOW = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
SNAPSHOTS = ["2024-01-07", "2024-01-14", "2024-02-04"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_and_prune_columns(spark, data_root):
    layers = Layers(spark, os.path.join(data_root, "sf0.01"))
    for df in (layers.sales_by_category_month, layers.price_history, layers.silver_carts):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
    fact_plan = _plan(layers.fact)
    assert "ReadSchema: struct<id:bigint,userId:bigint,date:string,products:array" in fact_plan


def test_merges_and_version_reads_prune_partitions(spark, data_root):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="shopsnap-test-"))
    batch = bronze_records(frame(spark, "products", [product(1, 1.0, "a", d) for d in SNAPSHOTS]),
                           "products", NOW)
    wh.insert_only(batch, "bronze", "products_raw")
    touched = wh.read("bronze", "products_raw", [dt.date(2024, 1, 14)])
    assert "PartitionFilters: [isnotnull(snapshot_date" in _plan(touched)
    assert touched.count() == 1
    states = spark.read.parquet(os.path.join(data_root, "sf0.01", "catalog_versions.parquet"))
    table = VersionedTable.create(spark, "prop_states", os.path.join(tempfile.mkdtemp(), "t"), states)
    plan = _plan(read_at_version(table.read(), 5))
    assert "PartitionFilters: [isnotnull(_version" in plan and "(_version" in plan


cart_lines = st.lists(st.tuples(st.integers(1, 4), st.integers(-1, 3)), max_size=4)
cart_rows = st.lists(
    st.tuples(st.integers(1, 6), st.integers(1, 3), st.sampled_from(SNAPSHOTS), cart_lines, st.integers(6, 7)),
    min_size=1, max_size=12)
