"""Insert-if-absent: add the rows whose key a table lacks, leave the rest alone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.schedule import ntz


def missing_keys(target: DataFrame, candidates: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct candidate keys (no null part) that match no target row on every key column.

    Keys compare exactly (case, blanks and accents matter).
    """
    cand = candidates.select(*keys).dropna(subset=keys).distinct()
    return cand.join(target.select(*keys).dropna(subset=keys).distinct(), keys, "left_anti")


def insert_missing(target: DataFrame, candidates: DataFrame, keys: list[str], fill: dict | None = None,
                   flag: str | None = None) -> DataFrame:
    """``target`` unchanged (repeats kept) plus one new row per missing key.

    Other columns of a new row come from ``fill``, else from the candidate,
    else they are null.  Candidates for one missing key that differ in a
    column taken from them raise an error.  ``flag`` names an optional
    boolean column marking new rows.
    """
    fill = dict(fill or {})
    new = missing_keys(target, candidates, keys)
    carried = [c for c in target.columns if c in candidates.columns and c not in keys and c not in fill]
    if carried:
        row = F.struct(*carried)
        rows = candidates.dropna(subset=keys).groupBy(*keys).agg(F.min(row).alias("_row"), F.max(row).alias("_other"))
        same = F.when(~F.col("_row").eqNullSafe(F.col("_other")), F.raise_error(F.concat(
            F.lit("different rows to insert for key "), F.to_json(F.struct(*keys)))).cast("boolean")).otherwise(F.lit(True))
        new = new.join(rows, keys).filter(same)
        fill |= {c: F.col("_row")[c] for c in carried}
    cols = []
    for field in target.schema.fields:
        if field.name in keys:
            cols.append(F.col(field.name))
        else:
            value = fill.get(field.name)
            cols.append((value if value is not None else F.lit(None)).cast(field.dataType).alias(field.name))
    added = new.select(*cols)
    if flag is None:
        return target.unionByName(added)
    return target.withColumn(flag, F.lit(False)).unionByName(added.withColumn(flag, F.lit(True)))


def insert_missing_categories(categories: DataFrame, products: DataFrame, run_at: dt.datetime) -> DataFrame:
    """The category catalog plus every (name, class) pair used by products that it lacks."""
    base = categories.drop("added") if "added" in categories.columns else categories
    return insert_missing(base, products, ["category_name", "category_class"],
                          fill={"created_at": ntz(run_at)}, flag="added")
