"""Content hash of a record's source fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def _in_order(dtype: DataType) -> bool:
    """True when every struct inside ``dtype`` already has its fields sorted by name."""
    if isinstance(dtype, StructType):
        names = [f.name for f in dtype.fields]
        return names == sorted(names) and all(_in_order(f.dataType) for f in dtype.fields)
    if isinstance(dtype, ArrayType):
        return _in_order(dtype.elementType)
    return True


def _canonical(expr: Column, dtype: DataType) -> Column:
    """Rebuild structs with fields sorted by name, recursively, so field order never matters.

    Values already in that order are passed through untouched (no per-element
    rebuild of arrays).
    """
    if _in_order(dtype):
        return expr
    if isinstance(dtype, StructType):
        fields = sorted(dtype.fields, key=lambda f: f.name)
        rebuilt = F.struct(*[_canonical(expr[f.name], f.dataType).alias(f.name) for f in fields])
        return F.when(expr.isNotNull(), rebuilt)
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType):
        return F.transform(expr, lambda e: _canonical(e, dtype.elementType))
    return expr


def record_hash(schema: StructType, fields: list[str] | None = None) -> Column:
    """SHA-256 hex of the JSON form of the named source fields, canonically ordered.

    The declared schema fixes every field's type, so ``10`` and ``10.0`` hash the
    same, and NULLs are part of the content: a NULL struct and a struct of NULLs
    hash differently.
    """
    names = fields or [f.name for f in schema.fields]
    by_name = {f.name: f for f in schema.fields}
    ordered = sorted(names)
    canon = F.struct(*[_canonical(F.col(n), by_name[n].dataType).alias(n) for n in ordered])
    return F.sha2(F.to_json(canon, {"ignoreNullFields": "false"}), 256)
