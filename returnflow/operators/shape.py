"""Row and type shaping shared by many jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def collapse_copies(df: DataFrame, key: str | list[str]) -> DataFrame:
    """Keep one row per key where rows equal in the key are identical copies.

    This is a hash-partitioned aggregation on the key (with a map-side
    partial step), so a repeated row never leaves its partition twice.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def decimals_as_double(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast every decimal column not named in ``keep`` to double.

    Jobs compute in exact decimals and convert only in their final
    projection.
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DecimalType) and f.name not in keep:
            cols.append(F.col(f.name).cast(T.DoubleType()).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(cols)
