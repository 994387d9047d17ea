"""Stored tables: a table is a Parquet folder at ``<root>/<layer>/<name>``.

Parquet is the storage format; Spark's own writers and readers do the work.
A job never overwrites a folder it is reading from: every stage writes its own
table, and schema merges read only the stored schema, never its rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAYERS = ("bronze", "silver", "gold", "quarantine", "models", "runs")


def table_path(root: str, layer: str, name: str) -> str:
    """Address of a table: ``<root>/<layer>/<name>``."""
    return f"{root.rstrip('/')}/{layer}/{name}"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A source table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """The schema of the table at ``path``, or None if there is none yet.
    Reads only Parquet footers."""
    try:
        return spark.read.parquet(path).schema
    except AnalysisException:
        return None


def overwrite_table(df: DataFrame, root: str, layer: str, name: str,
                    partition_by: list[str] | None = None, fmt: str = "parquet") -> str:
    """Replaces all rows of a table, without schema evolution."""
    path = table_path(root, layer, name)
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


#: Number types, each able to hold the values of those before it.
WIDENING = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType(), T.FloatType(), T.DoubleType()]


def _wider(stored: T.DataType, new: T.DataType) -> T.DataType:
    both = {stored, new}
    if not both <= set(WIDENING):
        return stored
    return T.DoubleType() if both == {T.LongType(), T.FloatType()} else max(both, key=WIDENING.index)


def merge_schema(stored: T.StructType | None, incoming: T.StructType) -> T.StructType:
    """Stored columns first, with their stored types unless a new number needs a
    wider one; new columns appended.
    Names match ignoring case, as Spark resolves them."""
    if stored is None:
        return incoming
    new = {f.name.lower(): f.dataType for f in incoming.fields}
    fields = [T.StructField(f.name, _wider(f.dataType, new.get(f.name.lower(), f.dataType))) for f in stored.fields]
    known = {f.name.lower() for f in fields}
    fields += [f for f in incoming.fields if f.name.lower() not in known]
    return T.StructType(fields)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Projects ``df`` onto ``schema``: missing columns become NULL, existing
    ones are cast to the schema's type, extra ones are dropped."""
    present = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = present.get(f.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.col(f"`{src}`").cast(f.dataType).alias(f.name))
    return df.select(*cols)


def overwrite_evolving(df: DataFrame, root: str, layer: str, name: str,
                       partition_by: list[str] | None = None) -> str:
    """Replaces all rows and merges the schema: new columns are added, and
    columns only the stored table had stay as NULL. A stored type changes only to a wider number."""
    spark = df.sparkSession
    path = table_path(root, layer, name)
    merged = merge_schema(stored_schema(spark, path), df.schema)
    return overwrite_table(conform(df, merged), root, layer, name, partition_by)


def write_and_reload(df: DataFrame, root: str, layer: str, name: str,
                     partition_by: list[str] | None = None, evolving: bool = False) -> DataFrame:
    """Writes a stage's table and returns a scan of it, so later stages start
    from stored data instead of recomputing the lineage."""
    if evolving:
        path = overwrite_evolving(df, root, layer, name, partition_by)
    else:
        path = overwrite_table(df, root, layer, name, partition_by)
    out = df.sparkSession.read.parquet(path)
    if partition_by:
        # Partition discovery puts the partition columns last and may re-type them.
        types = {f.name: f.dataType for f in df.schema.fields}
        out = out.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) if c in partition_by
                           else F.col(f"`{c}`") for c in df.columns])
    return out
