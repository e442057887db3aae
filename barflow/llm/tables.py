"""Table reading and skew-safe joins shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from barflow.session import configure, cut_lineage

# At most so many keys are broadcast by a join. Of any table, fewer keys than this hold over their even share of rows.
BROADCAST_KEYS = 10_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a folder. Texts go to Python in batches of at most 4 MB."""
    configure(spark).conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def pack(rows: DataFrame, **computed: Column) -> DataFrame:
    """All columns of ``rows`` as one column ``row``, beside computed ones, so that no names can clash."""
    return rows.select(F.struct(*(rows[c] for c in rows.columns)).alias("row"), *(c.alias(name) for name, c in computed.items()))


def unpack(packed: DataFrame, **results: Column) -> DataFrame:
    """The columns of ``row``, followed by results. A result replaces a column of the same name."""
    replaced = {name.lower() for name in results}
    kept = [name for name in packed.schema["row"].dataType.names if name.lower() not in replaced]
    return packed.select(*(F.col("row").getField(name).alias(name) for name in kept), *(c.alias(name) for name, c in results.items()))


def lookup(rows: DataFrame, table: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``table``, which has one row per key and counts that key's rows in ``n_rows``.

    A table of up to ``BROADCAST_KEYS`` keys is broadcast. Of a larger one, only the hot keys are: those that hold more
    than one in ``BROADCAST_KEYS`` rows, so they are fewer than that. Their rows stay where they are, and the rows of
    all other keys are shuffled. Both inputs are then read twice: store them first. ``how`` is inner or left.
    """
    total, keys = table.agg(F.sum("n_rows"), F.count("*")).first()
    if keys <= BROADCAST_KEYS:
        return rows.join(F.broadcast(table.drop("n_rows")), key, how)
    is_hot = F.col("n_rows") * BROADCAST_KEYS > total
    hot, other = F.broadcast(table.filter(is_hot).drop("n_rows")), table.filter(~is_hot).drop("n_rows")
    return rows.join(hot, key).unionByName(rows.join(hot.select(key), key, "left_anti").join(other, key, how))


def without(rows: DataFrame, unwanted: DataFrame, key: str) -> DataFrame:
    """``rows`` except those whose key is in ``unwanted``, which is broadcast if it has few rows. Null keys stay."""
    unwanted = cut_lineage(unwanted.select(key))
    few = unwanted.count() <= 50 * BROADCAST_KEYS
    return rows.join(F.broadcast(unwanted) if few else unwanted, key, "left_anti")
