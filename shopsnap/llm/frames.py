"""Running a function over the texts of a DataFrame, a bounded slice at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopsnap.llm.words import slices
from shopsnap.session import new_run_dir


def quoted(name: str) -> str:
    """A column name that may hold dots or spaces, for use in an expression."""
    return "`" + name.replace("`", "``") + "`"


def stored(df: DataFrame, label: str, folder: str | None = None) -> DataFrame:
    """The rows written to a new folder in the shared checkpoint folder, or in ``folder``, and read from there.

    Later steps reuse them without computing them again, also after executors are lost.
    """
    path = f"{folder}/{label}-{uuid4().hex}" if folder else new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(
    docs: DataFrame,
    outputs: str,
    work: Callable[[pa.Array], Sequence[pa.Array]],
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """The ``keep`` columns of every row, followed by what ``work`` returns for its text.

    ``outputs`` is the DDL of the new columns. ``work`` gets the texts of a few megabytes of rows (null:
    empty) and returns one array per new column. Other columns of ``docs`` are not read.
    """
    new = StructType.fromDDL(outputs)
    source = docs.select(*(F.col(quoted(k)) for k in keep), F.col(quoted(text)).alias("__read"))
    schema = StructType([*source.schema.fields[:-1], *new.fields])
    names = schema.names

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(len(names) - len(new)).cast(pa.large_string()), "")
            for row, _, offsets in slices(texts):
                size = len(offsets) - 1
                kept = [batch.column(k).slice(row, size) for k in range(len(names) - len(new))]
                yield pa.RecordBatch.from_arrays([*kept, *work(texts.slice(row, size))], names=names)

    return source.mapInArrow(run, schema)
