"""Shards of bounded size by extendible hashing.

Documents are dealt by the leading bits of a hash.  One bucket holds
everything at first; a bucket over the byte limit is split on its next bit,
the others stay as they are, until every bucket fits.  The bits are looked
at nine at a time, and each further round reads only buckets still too
large.  Sizes are summed before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.joins import bounded_broadcast
from tillroll.llm.tables import stored

LIMIT_BYTES = 64 << 20
KEY_BITS = 63
ROUND_BITS = 9


def shard_key(*identity: str) -> Column:
    """32 bits of the document's hash, then 31 of its row, so that even repeated rows can be split."""
    row = F.xxhash64(F.monotonically_increasing_id())
    return F.shiftleft(F.xxhash64(*identity).bitwiseAND((1 << 32) - 1), 31).bitwiseOR(row.bitwiseAND((1 << 31) - 1))


def assign(sized: DataFrame, limit: int = LIMIT_BYTES) -> DataFrame:
    """Add ``shard`` (its hash bits as text, empty for a single shard) and ``shard_bytes`` to stored rows.

    ``sized`` has ``key`` and ``bytes``.  Only a shard of a single row can be over the limit.
    """
    rest, done = sized, None
    for bits in range(ROUND_BITS, KEY_BITS + 1, ROUND_BITS):
        cell = F.shiftright("key", KEY_BITS - bits)
        cells = stored(rest.groupBy(cell.alias("cell")).agg(F.sum("bytes").alias("n"), F.count("*").alias("rows")), "shard-cells")
        above = F.explode(F.sequence(F.lit(0), F.lit(ROUND_BITS))).alias("up")
        buckets = cells.select("cell", "n", "rows", above).withColumn("prefix", F.expr("shiftright(cell, up)"))
        fits = buckets.groupBy("up", "prefix").agg(F.sum("n").alias("total"), F.sum("rows").alias("rows")) \
            .filter((F.col("total") <= limit) | (F.col("rows") == 1) | F.lit(bits == KEY_BITS) & (F.col("up") == 0)).drop("rows")
        directory = stored(buckets.join(fits, ["up", "prefix"]).groupBy("cell").agg(F.max_by(F.struct("up", "prefix", "total"), "up").alias("b")).select(
            F.col("cell").alias("_cell"), F.lpad(F.bin("b.prefix"), bits - F.col("b.up"), F.lit("0")).alias("shard"),
            F.col("b.total").alias("shard_bytes")), "shard-directory")
        found = rest.join(bounded_broadcast(directory), cell == F.col("_cell"), "left").drop("_cell")
        part = found.filter("shard is not null")
        done = part if done is None else done.unionByName(part)
        if cells.count() == directory.count():
            return done
        rest = found.filter("shard is null").drop("shard", "shard_bytes")
    return done


def document_shards(documents: DataFrame, limit: int = LIMIT_BYTES) -> DataFrame:
    """``doc_id``, ``bytes``, ``shard`` and ``shard_bytes`` for each row of ``documents``; a null text has no bytes."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = stored(documents.select("doc_id", size.alias("bytes"), shard_key("doc_id").alias("key")), "shard-sizes")
    return assign(rows, limit).drop("key")


def write_shards(documents: DataFrame, path: str, limit: int = LIMIT_BYTES) -> None:
    """Write ``documents`` as Parquet under ``path``, a folder ``shard=...`` for each shard."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = stored(documents.select(F.struct("*").alias("row"), size.alias("bytes"), shard_key("doc_id").alias("key")), "shard-rows")
    # Bits get a letter in front, else folder names would be read back as numbers.
    assign(rows, limit).select("row.*", F.concat(F.lit("b"), "shard").alias("shard")).repartition("shard").write.partitionBy("shard").parquet(path)
