"""Official statistics files: cleaned headers, long form and typed values.

Each file's header is its line 1. Header names are cleaned with Column
expressions: a leading byte-order mark is removed, each space, ``;``, brace,
parenthesis, comma, newline, tab and ``=`` becomes ``_``, and a name equal to
an earlier one in the same file gets ``_2``, ``_3``, ...
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador.functions.text import sanitize_name_col
from tasador.operators.joins import checked_broadcast


def clean_header(names: Column) -> Column:
    """Cleans an array of header names and numbers repeats."""
    cleaned = F.transform(names, sanitize_name_col)

    def numbered(x, i):
        earlier = F.size(F.filter(F.slice(cleaned, 1, i), lambda y: y == x))
        return F.when(earlier > 0, F.concat(x, F.lit("_"), (earlier + 1).cast("string"))).otherwise(x)

    return F.transform(cleaned, numbered)


def split_fields(line: Column, sep: str = ";") -> Column:
    return F.split(line, sep, -1)


def headers(lines: DataFrame) -> DataFrame:
    """One row per dataset: its cleaned header names."""
    return lines.where(F.col("line_number") == 1) \
        .select("dataset", clean_header(split_fields(F.col("line"))).alias("names"))


def long_fields(lines: DataFrame) -> DataFrame:
    """One row per data line and header column: dataset, line_number,
    column_name and value (NULL when empty or missing)."""
    head, _ = checked_broadcast(headers(lines), max_rows=100_000)
    data = lines.where(F.col("line_number") > 1) \
        .select("dataset", "line_number", split_fields(F.col("line")).alias("fields"))
    joined = data.join(head, "dataset")
    cells = joined.select("dataset", "line_number", "fields",
                          F.posexplode("names").alias("idx", "column_name"))
    value = F.get(F.col("fields"), F.col("idx"))
    return cells.select("dataset", "line_number", "column_name",
                        F.when(value != "", value).alias("value"))


def parse_spanish_number(text: Column) -> Column:
    """``1.234,5`` style text to a double: ``.`` groups thousands and ``,``
    marks decimals; ``..``, empty or unreadable text is NULL."""
    t = F.trim(text)
    normal = F.regexp_replace(F.regexp_replace(t, r"\.", ""), ",", ".")
    return F.when((t == "..") | (t == ""), F.lit(None).cast("double")) \
        .otherwise(normal.try_cast("double"))


def statistics_long_form(lines: DataFrame, period_header: str = "Periodo") -> DataFrame:
    """One typed row per data line and measure: region (the first field),
    period (the field under ``period_header``) and every later field as a
    measure with its numeric value."""
    head, _ = checked_broadcast(headers(lines), max_rows=100_000)
    head = head.withColumn("period_idx", F.array_position("names", period_header) - 1) \
        .where(F.col("period_idx") >= 0)
    data = lines.where(F.col("line_number") > 1) \
        .select("dataset", "line_number", split_fields(F.col("line")).alias("fields"))
    joined = data.join(head, "dataset")
    cells = joined.select(
        "dataset", "line_number", "fields", "period_idx",
        F.trim(F.get("fields", 0)).alias("region"),
        F.trim(F.get("fields", F.col("period_idx"))).alias("period"),
        F.posexplode("names").alias("idx", "measure"),
    ).where(F.col("idx") > F.col("period_idx"))
    return cells.select("dataset", "line_number", "region", "period", "measure",
                        parse_spanish_number(F.get("fields", F.col("idx"))).alias("value"))


#: Digits, plain or with dots between groups of three, and a comma before decimals.
SPANISH_NUMBER = r"^-?(\d+|\d{1,3}(\.\d{3})+)(,\d+)?$"


def column_types(lines: DataFrame) -> DataFrame:
    """One row per dataset: its column names in order and whether each holds numbers only."""
    head = headers(lines)
    fields = (lines.where("line_number > 1").select("dataset", F.posexplode(split_fields(F.col("line"))).alias("idx", "raw"))
              .select("dataset", "idx", trimmed_value(F.col("raw")).alias("value")).where("value is not null"))
    numeric = fields.groupBy("dataset", "idx").agg(F.bool_and(F.col("value").rlike(SPANISH_NUMBER)).alias("numeric"))
    numeric = numeric.where("numeric").groupBy("dataset").agg(F.collect_set("idx").alias("numeric"))
    at = F.coalesce("numeric", F.array().cast("array<int>"))
    return head.join(numeric, "dataset", "left").select(
        "dataset", "names", F.transform("names", lambda _, i: F.array_contains(at, i)).alias("numeric"))


def trimmed_value(raw: Column) -> Column:
    """A field without spaces and tabs at its ends; NULL if nothing or ``..`` is left."""
    text = F.btrim(raw, F.lit(" \t"))
    return F.when(~text.isin("", ".."), text)


def wide_table(lines: DataFrame, names: list[str], numeric: list[bool]) -> DataFrame:
    """The data lines of one dataset with a typed column per header field."""
    fields = split_fields(F.col("line"))
    columns = []
    for i, (name, is_number) in enumerate(zip(names, numeric, strict=True)):
        value = trimmed_value(F.get(fields, F.lit(i)))
        columns.append((parse_spanish_number(value) if is_number else value).alias(name))
    return lines.where("line_number > 1").select(*columns)
