"""Small helpers on DataFrames that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickspark.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and values such as generated row numbers stay as they are.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_hash(text: Column) -> Column:
    """64-bit hash by which a row's text is recognised without moving it."""
    return F.xxhash64(text)


def packed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Whole rows as one struct, beside the id and text hash that identify them.

    Joins on this form cannot clash with the caller's column names; unpack with
    ``select("row.*")``.
    """
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(id_col).alias("row_doc"), text_hash(F.col(text_col)).alias("row_text"))


def same_row(left: DataFrame, right: DataFrame) -> Column:
    """Join condition: same id and same text, nulls being equal."""
    return left.row_doc.eqNullSafe(right.row_doc) & left.row_text.eqNullSafe(right.row_text)


def broadcast_if_small(table: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """Broadcast a stored table only if a count shows it is small; otherwise Spark joins it by shuffling."""
    return F.broadcast(table) if table.count() <= most_rows else table
