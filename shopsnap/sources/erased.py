"""The customers whose personal data was erased, so that no later load brings it back."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsnap.sources import fs
from shopsnap.sources.tables import MAIN, Warehouse

DDL = "user_id BIGINT"


def _path(warehouse: Warehouse) -> str:
    return warehouse.on_branch(MAIN).state_path("erased_customers")


def remember_erased(warehouse: Warehouse, user_ids: Iterable[int]) -> None:
    """Add customers to the list. It holds for all branches."""
    ids = warehouse.spark.createDataFrame([(i,) for i in user_ids], DDL)
    ids.coalesce(1).write.mode("append").parquet(_path(warehouse))


def without_erased(warehouse: Warehouse, records: DataFrame, id_column: str = "id") -> DataFrame:
    """The user records of all other customers."""
    path = _path(warehouse)
    if not fs.exists(warehouse.spark, path):
        return records
    erased = warehouse.spark.read.schema(DDL).parquet(path).select(F.col("user_id").alias(id_column))
    return records.join(erased, id_column, "left_anti").select(*records.columns)
