"""Column profiles, whatever the column count, returned long: one row per column.
Distinct values are counted over (column, value) pairs, the rest in one wide aggregate.

Wide aggregates are turned long with ``inline(array(struct...))``, which is a
projection on the single result row, so no extra job or shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasador.functions.text import plain_decimal

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
           T.DecimalType)
FLOATING = (T.FloatType, T.DoubleType)


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def profiled_columns(df: DataFrame, exclude=("geometry",)) -> list[T.StructField]:
    """The columns a profile covers; names in ``exclude`` match ignoring case."""
    skip = {e.lower() for e in exclude}
    return [f for f in df.schema.fields if f.name.lower() not in skip]


def _long(wide: DataFrame, rows: list[Column]) -> DataFrame:
    return wide.select(F.inline(F.array(*rows)))


def null_counts(df: DataFrame, exclude=()) -> DataFrame:
    """NULLs per column (NaN and empty arrays are values)."""
    fields = profiled_columns(df, exclude)
    wide = df.agg(*[F.count_if(_c(f.name).isNull()).alias(f"n{i}") for i, f in enumerate(fields)])
    return _long(wide, [F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("nulls"))
                        for i, f in enumerate(fields)])


def _missing(f: T.StructField) -> Column:
    c = _c(f.name)
    if isinstance(f.dataType, FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_counts(df: DataFrame, exclude=("geometry",)) -> DataFrame:
    """NULL, or NaN in floating-point columns, per column."""
    fields = profiled_columns(df, exclude)
    wide = df.agg(*[F.count_if(_missing(f)).alias(f"n{i}") for i, f in enumerate(fields)])
    return _long(wide, [F.struct(F.lit(f.name).alias("column_name"),
                                 F.col(f"n{i}").alias("missing")) for i, f in enumerate(fields)])


def columns_with_missing(df: DataFrame, exclude=("geometry",)) -> DataFrame:
    """Only the columns that have a missing value, with the count."""
    return missing_counts(df, exclude).where(F.col("missing") > 0)


def _value_key(f: T.StructField) -> Column:
    """A value as text that only equal values share; NULL stays NULL. Every NaN is one
    value, and so are 0.0 and -0.0."""
    c = _c(f.name)
    if isinstance(f.dataType, FLOATING):
        return (c + F.lit(0.0)).cast("string")
    if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return F.when(c.isNotNull(), F.to_json(F.struct(c)))
    return c.cast("string")


def _distinct_with_nulls(df: DataFrame, exclude) -> DataFrame:
    """Per column, its distinct values without and with NULL. Rows become narrow
    (column, value) pairs, whose repeats go before the shuffle."""
    fields = profiled_columns(df, exclude)
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"), _value_key(f).alias("value")) for f in fields])
    counts = df.select(F.inline(pairs)).distinct().groupBy("column_name").agg(
        F.count("value").alias("distinct_non_null"), F.count(F.lit(1)).alias("distinct_with_null"))
    names = df.sparkSession.createDataFrame([(f.name,) for f in fields], "column_name string")
    # Columns of an empty table still get a row, with 0.
    return names.join(counts, "column_name", "left").na.fill(0)


def distinct_counts(df: DataFrame, exclude=("geometry",)) -> DataFrame:
    """Exact distinct non-NULL values per column."""
    return _distinct_with_nulls(df, exclude).select("column_name", F.col("distinct_non_null").alias("distinct_values"))


def _value_hash(f: T.StructField) -> Column:
    """64-bit hash of a value; NULL stays NULL. Adding 0.0 makes -0.0 and 0.0
    one value, and every NaN hashes alike."""
    c = _c(f.name)
    if isinstance(f.dataType, FLOATING):
        c = c.cast("double") + F.lit(0.0)
    return F.when(_c(f.name).isNotNull(), F.xxhash64(c))


def approx_distinct_counts(df: DataFrame, exclude=("geometry",), rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL values per column in one pass.

    Every row is unpivoted to (column, hash of its value) and one
    HyperLogLog++ sketch per column is built by a grouped aggregate, so the
    sketches merge map-side and the estimate does not depend on row order or
    partitioning. A single grouped sketch keeps the aggregation buffer small
    where one sketch per column in a wide aggregate would not.
    """
    fields = profiled_columns(df, exclude)
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"), _value_hash(f).alias("h"))
                      for f in fields])
    est = df.select(F.inline(pairs)).groupBy("column_name") \
        .agg(F.approx_count_distinct("h", rsd).cast("bigint").alias("approx_distinct"))
    names = df.sparkSession.createDataFrame([(f.name,) for f in fields], "column_name string")
    # Columns of an empty table still get a row, with 0.
    return names.join(est, "column_name", "left") \
        .select("column_name", F.coalesce("approx_distinct", F.lit(0)).cast("bigint").alias("approx_distinct"))


def cardinality_report(df: DataFrame, exclude=("geometry",)) -> DataFrame:
    """Distinct values per column, NULL counted as one more value."""
    return _distinct_with_nulls(df, exclude).select(
        "column_name", F.col("distinct_with_null").alias("cardinality"))


def value_text(f: T.StructField) -> Column:
    """A value as text: integers in plain digits, doubles in decimal notation."""
    c = _c(f.name)
    if isinstance(f.dataType, FLOATING):
        # Adding 0.0 turns -0.0 into 0.0, so both render as one value.
        return plain_decimal(c.cast("double") + F.lit(0.0))
    return c.cast("string")


def value_domains(df: DataFrame, below: int = 1000, exclude=("geometry",)) -> DataFrame:
    """Every distinct value, NULL included, of each column with fewer than
    ``below`` of them. One cardinality pass picks the columns (a one-row
    result); one unpivot and ``distinct`` lists their values."""
    card = cardinality_report(df, exclude).collect()
    keep = {r["column_name"] for r in card if r["cardinality"] < below}
    fields = [f for f in profiled_columns(df, exclude) if f.name in keep]
    if not fields:
        return df.sparkSession.createDataFrame([], "column_name string, value string")
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"), value_text(f).alias("value"))
                      for f in fields])
    # Dedupe on typed values first: NaN and -0.0 must compare as numbers.
    return df.select(F.inline(pairs)).distinct()


def _min_max_text(f: T.StructField, agg) -> Column:
    c = _c(f.name)
    if isinstance(f.dataType, FLOATING):
        return plain_decimal(agg(c.cast("double")))
    if isinstance(f.dataType, NUMERIC):
        return agg(c).cast("string")
    if isinstance(f.dataType, T.StringType):
        return agg(c)
    return agg(c.cast("string"))


def describe_table(df: DataFrame, exclude=("geometry",)) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of every column,
    in one aggregation. Mean and deviation are NULL for text; min and max are
    text (numbers compared as numbers, strings by code point)."""
    fields = profiled_columns(df, exclude)
    aggs = []
    for i, f in enumerate(fields):
        c = _c(f.name)
        numeric = isinstance(f.dataType, NUMERIC)
        aggs += [
            F.count(c).alias(f"c{i}"),
            (F.avg(c.cast("double")) if numeric else F.lit(None).cast("double")).alias(f"m{i}"),
            (F.stddev_samp(c.cast("double")) if numeric else F.lit(None).cast("double")).alias(f"s{i}"),
            _min_max_text(f, F.min).alias(f"lo{i}"),
            _min_max_text(f, F.max).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    return _long(wide, [F.struct(
        F.lit(f.name).alias("column_name"), F.col(f"c{i}").alias("count"),
        F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
        F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
        for i, f in enumerate(fields)])


def drop_constant_columns(df: DataFrame, keep=(), count_null: bool = False):
    """Finds columns with at most one distinct value and drops them.

    ``count_null`` decides whether NULL counts as a value. Columns in ``keep``
    are never dropped. Returns (report, pruned frame); the report has both
    conventions, so one aggregation serves either rule.
    """
    keep_l = {k.lower() for k in keep}
    report = _distinct_with_nulls(df, exclude=())
    protected = F.lower(F.col("column_name")).isin(*keep_l) if keep_l else F.lit(False)
    report = report.select(
        "column_name", "distinct_non_null", "distinct_with_null",
        (~protected & (F.col("distinct_non_null") <= 1)).alias("dropped_ignoring_null"),
        (~protected & (F.col("distinct_with_null") <= 1)).alias("dropped_counting_null"),
    )
    rule = "dropped_counting_null" if count_null else "dropped_ignoring_null"
    dropped = [r["column_name"] for r in report.where(F.col(rule)).collect()]
    return report, df.drop(*dropped)


def columns_by_table(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL count of every column of every table: (table, column_name, non_null)."""
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        wide = df.agg(*[F.count(_c(f.name)).alias(f"n{i}") for i, f in enumerate(fields)])
        parts.append(wide.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table"), F.lit(f.name).alias("column_name"),
                     F.col(f"n{i}").alias("non_null")) for i, f in enumerate(fields)]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compare_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """For each unordered pair of tables, the columns found in one only
    (names compared case-sensitively), with that column's non-NULL count.
    The pairing is decided from the schemas; counts come from one pass per table."""
    names = sorted(tables)
    cols = {n: {f.name for f in tables[n].schema.fields} for n in names}
    rows = []
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            rows += [(a, b, c, a) for c in sorted(cols[a] - cols[b])]
            rows += [(a, b, c, b) for c in sorted(cols[b] - cols[a])]
    spark = next(iter(tables.values())).sparkSession
    pairs = spark.createDataFrame(rows, "table_a string, table_b string, column_name string, present_in string")
    counts = columns_by_table(tables).withColumnRenamed("table", "present_in")
    return pairs.join(counts, ["present_in", "column_name"]) \
        .select("table_a", "table_b", "column_name", "present_in", "non_null")


def populated_columns_by_group(df: DataFrame, group: str, columns: list[str]) -> DataFrame:
    """Per group (NULL its own group): rows, and how many of ``columns`` hold
    at least one value in it."""
    present = [c for c in columns if c in df.columns]
    g = df.groupBy(group).agg(F.count(F.lit(1)).alias("pages"),
                              *[F.count(_c(c)).alias(f"n{i}") for i, c in enumerate(present)])
    filled = sum((F.when(F.col(f"n{i}") > 0, 1).otherwise(0) for i in range(len(present))), F.lit(0))
    return g.select(group, "pages", filled.cast("int").alias("populated_columns"))
