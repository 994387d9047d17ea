"""Landing listing-page files with Structured Streaming.

Page files are whole-file JSON documents dropped into a landing folder. A file
stream picks up the files it has not seen (its checkpoint records them), runs
``availableNow`` until nothing new is left, and stops. Each micro-batch is
written by ``foreachBatch`` into its own ``landing_batch=<id>`` partition with
dynamic partition overwrite, so replaying a batch after a failure rewrites
the same partition instead of adding rows: every file lands exactly once.
Files that are not valid JSON go to a quarantine table with their text.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from tasador.functions.dates import capture_digits, capture_time
from tasador.schemas import PAGE_ENVELOPE, PAGE_LATER_FIELDS
from tasador.sources.files import decoded_name
from tasador.sources.tables import merge_schema

CORRUPT = "_corrupt_record"
# Types of page columns a landed table may not hold yet (a field no file had).
KNOWN_TYPES = {f.name: f.dataType for f in list(PAGE_ENVELOPE.fields) + list(PAGE_LATER_FIELDS.fields)}
KNOWN_TYPES.update({"readable_date": T.TimestampType(), "position": T.IntegerType()})
BATCH_COL = "landing_batch"
#: A file may arrive any time after newer ones; by default those over a week older are skipped.
ANY_AGE = "36500d"
#: Spark looks up the files of each batch in this many tasks; by default nearly every file gets its own.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
#: What opening a file counts, in bytes, when files are dealt to tasks. At Spark's 4 MB a task gets some
#: thirty page files at most, and each task writes a file of its own.
OPEN_COST = "spark.sql.files.openCostInBytes"
PAGE_OPEN_COST = 256 * 1024


def page_stream(spark: SparkSession, landing_dir: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of new page files against ``schema``, with the file
    name, its modification time and the corrupt-record text of invalid files."""
    full = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    reader = spark.readStream.schema(full).option("multiLine", True) \
        .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT) \
        .option("pathGlobFilter", "*.json").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.json(landing_dir)
    return df.select("*", decoded_name(F.col("_metadata.file_name")).alias("file_name"),
                     F.col("_metadata.file_modification_time").alias("file_modified"))


def with_capture(df: DataFrame) -> DataFrame:
    """Adds the capture digits and capture time taken from the file name."""
    return df.withColumns({
        "extracted_date": capture_digits("file_name"),
        "readable_date": capture_time(capture_digits("file_name")),
    })


def invalid_json() -> F.Column:
    """The file is not JSON at all. The reader also flags a valid file whose
    field does not fit its declared type; that one keeps its row, with the
    mismatched field NULL."""
    return F.col(CORRUPT).isNotNull() & F.try_parse_json(F.col(CORRUPT)).isNull()


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Idempotent append: the batch replaces only its own partition."""
    out = df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(BATCH_COL, *(partition_by or [])).parquet(path)


def run_available(stream: DataFrame, writer: DataStreamWriter) -> None:
    """Runs a stream over everything available and blocks until done."""
    conf = stream.sparkSession.conf
    before = {name: conf.get(name) for name in (LISTING_TASKS, OPEN_COST)}
    conf.set(LISTING_TASKS, min(int(before[LISTING_TASKS]), 64))
    conf.set(OPEN_COST, PAGE_OPEN_COST)
    try:
        writer.trigger(availableNow=True).start().awaitTermination()
    finally:
        for name, value in before.items():
            conf.set(name, value)


def drain(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Processes everything available, batch by batch, and blocks until done."""
    run_available(stream, stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint))


def landed_columns(schema: T.StructType) -> list[str]:
    return ["file_name", "extracted_date", "readable_date"] + [f.name for f in schema.fields]


def land_pages(spark: SparkSession, landing_dir: str, table: str, quarantine: str, checkpoint: str,
               schema: T.StructType = PAGE_ENVELOPE, max_files_per_trigger: int | None = None,
               transform: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Drains new page files into the landed pages table (plus quarantine).

    ``transform`` may reshape the valid rows before they are written (for
    example, exploding listings straight from the stream).
    """
    stream = with_capture(page_stream(spark, landing_dir, schema, max_files_per_trigger))
    cols = landed_columns(schema)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        invalid = invalid_json()
        good = batch.where(~invalid).select(*cols)
        if transform is not None:
            good = transform(good)
        write_batch(good, table, batch_id)
        bad = batch.where(invalid) \
            .select("file_name", "file_modified", F.col(CORRUPT).alias("text"),
                    F.lit("invalid_json").alias("reason"))
        write_batch(bad, quarantine, batch_id)
        batch.unpersist()

    drain(stream, handle, checkpoint)


def read_landed(spark: SparkSession, table: str, columns: list[str] | None = None) -> DataFrame:
    """The landed table without its batch column, merging the schemas of all
    batches (rows from before a field existed read it as NULL)."""
    try:
        df = spark.read.option("mergeSchema", True).parquet(table).drop(BATCH_COL)
    except AnalysisException:
        return None
    if columns:
        present = set(df.columns)
        df = df.select(*[F.col(c) if c in present
                         else F.lit(None).cast(KNOWN_TYPES.get(c, T.StringType())).alias(c)
                         for c in columns])
    return df


# ---------------------------------------------------------------- evolution

def _load_schema(spark: SparkSession, state: str) -> T.StructType | None:
    try:
        row = spark.read.parquet(state).orderBy(F.desc("version")).first()
    except AnalysisException:
        return None
    return T.StructType.fromJson(json.loads(row["schema_json"])) if row else None


def _save_schema(spark: SparkSession, state: str, schema: T.StructType) -> None:
    prev = _load_version(spark, state)
    spark.createDataFrame([(prev + 1, schema.json())], "version long, schema_json string") \
        .write.mode("append").parquet(state)


def _load_version(spark: SparkSession, state: str) -> int:
    try:
        v = spark.read.parquet(state).agg(F.max("version")).first()[0]
    except AnalysisException:
        return 0
    return v or 0


def _storable(dt: T.DataType) -> T.DataType:
    """Nested values of a newly seen field are kept as JSON text."""
    return T.StringType() if isinstance(dt, (T.StructType, T.ArrayType, T.MapType)) else dt


def evolve_schema(texts: DataFrame, stored: T.StructType) -> T.StructType:
    """Merges the top-level fields of JSON documents, one text each, into ``stored``: new
    fields are appended with their inferred type; of stored types only numbers get wider."""
    # Inferring from files costs a copy of all their paths for each file; texts have no such cost.
    inferred = texts.sparkSession.read.option("mode", "DROPMALFORMED").json(texts.rdd.map(lambda row: row[0])).schema
    extra = T.StructType([T.StructField(f.name, _storable(f.dataType)) for f in inferred.fields
                          if f.name != CORRUPT])
    return merge_schema(stored, extra)


def land_evolving(spark: SparkSession, landing_dir: str, table: str, quarantine: str,
                  checkpoint: str, state: str, base: T.StructType = PAGE_ENVELOPE) -> T.StructType:
    """One drain that first widens the page schema with the top-level fields
    of the new files, then restarts the stream on the same checkpoint with it.

    A stream of its own, with its checkpoint beside the other, finds the new files' fields."""
    if _load_schema(spark, state) is None:
        _save_schema(spark, state, base)
    texts = spark.readStream.option("pathGlobFilter", "*.json").option("maxFileAge", ANY_AGE) \
        .text(landing_dir, wholetext=True)

    def widen(batch: DataFrame, _: int) -> None:
        stored = _load_schema(spark, state)
        merged = evolve_schema(batch, stored)
        if merged != stored:
            _save_schema(spark, state, merged)

    drain(texts, widen, checkpoint.rstrip("/") + "-fields")
    merged = _load_schema(spark, state)
    land_pages(spark, landing_dir, table, quarantine, checkpoint, schema=merged)
    return merged


# ---------------------------------------------------------------- rescue

def rescue_unknown_fields(spark: SparkSession, landing_dir: str,
                          declared: list[str] | None = None) -> DataFrame:
    """For every valid page file, its top-level fields outside ``declared``
    (compared case-sensitively) as one JSON object text, or NULL if none.

    Files are read whole, parsed to the variant type, and the unknown entries
    are kept with ``map_filter``; values keep their JSON types."""
    declared = declared or [f.name for f in PAGE_ENVELOPE.fields]
    raw = spark.read.option("pathGlobFilter", "*.json").text(landing_dir, wholetext=True) \
        .select(decoded_name(F.col("_metadata.file_name")).alias("file_name"),
                F.try_parse_json("value").alias("v"))
    fields = F.try_variant_get("v", "$", "map<string,variant>")
    valid = raw.where(F.col("v").isNotNull() & fields.isNotNull())
    unknown = F.map_filter(fields, lambda k, _: ~k.isin(*declared))
    return valid.select("file_name", F.when(F.size(unknown) > 0, F.to_json(unknown)).alias("_rescued_data"))
