"""Profiles of the extracts: copies, versions, nulls and distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Key of every growing extract.
EXTRACT_KEYS = {
    "shoppers": ["shopper_id"],
    "products": ["product_id"],
    "receipts": ["receipt_id"],
    "receipt_lines": ["receipt_id", "line_no"],
}

_ORDERED = (T.IntegerType, T.LongType, T.DoubleType, T.DateType, T.TimestampNTZType, T.TimestampType)


def source_duplicate_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per growing extract: all rows, distinct rows and distinct keys."""
    parts = []
    for name, keys in EXTRACT_KEYS.items():
        df = tables[name]
        for measure, frame in (("rows", df), ("distinct_rows", df.distinct()),
                               ("distinct_keys", df.select(*keys).distinct())):
            parts.append(frame.agg(F.count(F.lit(1)).alias("n"))
                         .select(F.lit(name).alias("table_name"), F.lit(measure).alias("measure"), "n"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.groupBy("table_name").agg(
        *[F.sum(F.when(F.col("measure") == m, F.col("n"))).cast("long").alias(m)
          for m in ("rows", "distinct_rows", "distinct_keys")])


def _as_text(df: DataFrame, field: T.StructField):
    c = F.col(field.name)
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return F.when(c.isNotNull(), F.to_json(c))
    return c.cast("string")


def profile_columns(name: str, df: DataFrame) -> DataFrame:
    """Null count, exact distinct count and min/max text of every column of one table.

    Values are unpivoted to (column, text) pairs so that one grouped
    distinct over all columns replaces a pass per column; text is exact for
    strings, and lists compare by their JSON rendering.
    """
    fields = df.schema.fields
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), _as_text(df, f).alias("value")) for f in fields
    ])).alias("p")).select("p.*")
    distinct_values = pairs.filter(F.col("value").isNotNull()).distinct() \
        .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in fields:
        aggs.append(F.count(F.when(F.col(f.name).isNull(), 1)).alias(f"n__{f.name}"))
        if isinstance(f.dataType, _ORDERED):
            aggs.append(F.min(f.name).cast("string").alias(f"lo__{f.name}"))
            aggs.append(F.max(f.name).cast("string").alias(f"hi__{f.name}"))
    summary = df.agg(*aggs)
    per_column = summary.select("rows", F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"n__{f.name}").alias("nulls"),
                 (F.col(f"lo__{f.name}") if isinstance(f.dataType, _ORDERED) else F.lit(None).cast("string"))
                 .alias("min_text"),
                 (F.col(f"hi__{f.name}") if isinstance(f.dataType, _ORDERED) else F.lit(None).cast("string"))
                 .alias("max_text"))
        for f in fields])).alias("c")).select("rows", "c.*")
    return per_column.join(distinct_values, "column_name", "left").select(
        F.lit(name).alias("table_name"), "column_name", "rows", "nulls",
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"), "min_text", "max_text")


def profile_source_columns(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        part = profile_columns(name, df)
        out = part if out is None else out.unionByName(part)
    return out
