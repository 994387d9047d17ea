"""From landed search pages to listing sightings, history and snapshot.

A page's ``elementList`` is JSON text. It is parsed with ``from_json`` against
a declared schema holding only the fields the cleaned tables need, so the
parse prunes everything else. Pages are exploded with ``posexplode`` and the
page text is never copied onto listing rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasador.functions.dates import (
    TIMESTAMPED_NAME, capture_digits, capture_time, quarter_end_period,
)
from tasador.functions.text import to_int_strict
from tasador.schemas import LISTING_COLUMNS, LISTING_COLUMN_NAMES, LISTING_PARSE


def land_keys(pages: DataFrame) -> DataFrame:
    """Adds ``extracted_date`` (the capture digits, or ``''``) and
    ``readable_date`` (the capture time, or NULL) to landed pages."""
    return pages.withColumns({
        "extracted_date": capture_digits("file_name"),
        "readable_date": capture_time(capture_digits("file_name")),
    })


def _only_array(text: Column, element: T.DataType) -> Column:
    """The elements of a text that is one JSON array and nothing more, else NULL. The text is
    read as the content of an array: text after it makes a second element or invalid JSON,
    and a lone value isn't an array, all of which a bare array's parser may let pass."""
    around = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(T.ArrayType(element)))
    # The array around it names the parsed text, so that it is parsed once.
    return F.transform(F.array(around), lambda a: F.when(F.size(a) == 1, a[0]))[0]


def json_array_elements(text: Column) -> Column:
    """Each element of a JSON array as JSON text; NULL unless the text is a
    JSON array."""
    return _only_array(text, T.StringType())


def typed_elements(text: Column, fields: set[str] | None = None) -> Column:
    """The listing objects of a page, parsed with the listing schema, or only
    the given fields of it. NULL unless the text is a JSON array whose elements
    are all objects."""
    kept = [f for f in LISTING_PARSE.fields if fields is None or f.name in fields]
    parsed = _only_array(text, T.StructType(kept))
    return F.transform(F.array(parsed), lambda a: F.when(F.forall(a, lambda e: e.isNotNull()), a))[0]


def is_timestamped(file_name: Column) -> Column:
    """The name ends in ``_<14 digits>.json`` forming a valid calendar time."""
    return file_name.rlike(TIMESTAMPED_NAME) & capture_time(capture_digits(file_name)).isNotNull()


def explode_page_listings(pages: DataFrame) -> DataFrame:
    """One row per element of every page whose list is a JSON array: the page
    keys, the 0-based ``position``, ``property_code`` and the element as JSON
    text. Empty, NULL or unparseable lists give no rows."""
    keyed = land_keys(pages.select("file_name", "elementList"))
    exploded = keyed.select(
        "file_name", "extracted_date", "readable_date",
        F.posexplode(json_array_elements(F.col("elementList"))).alias("position", "listing"),
    )
    return exploded.select(
        "file_name", "extracted_date", "readable_date", "position",
        F.get_json_object("listing", "$.propertyCode").alias("property_code"),
        "listing",
    )


def _typed_value(raw: Column, kind: str) -> Column:
    if kind == "string":
        return raw
    if kind == "int":
        return to_int_strict(raw)
    return raw.try_cast(kind)


def typed_sightings(pages: DataFrame, columns: list[str] | None = None, carried: tuple[str, ...] = ()) -> DataFrame:
    """Listing sightings of usable pages with cleaned, typed columns.

    A usable page has a timestamped name and a list that is a JSON array of
    objects. Output: ``file_name``, ``extracted_date``, ``readable_date``,
    ``position``, the page columns to be ``carried`` along and the chosen listing
    columns (all by default).
    """
    wanted = set(LISTING_COLUMN_NAMES if columns is None else columns) | {"property_code"}
    fields = {path.split(".")[0] for name, path, _ in LISTING_COLUMNS if name in wanted}
    usable = land_keys(pages.select("file_name", "elementList", *carried)) \
        .where(F.col("file_name").rlike(TIMESTAMPED_NAME) & F.col("readable_date").isNotNull())
    exploded = usable.select(
        "file_name", "extracted_date", "readable_date", *carried,
        F.posexplode(typed_elements(F.col("elementList"), fields)).alias("position", "e"),
    )
    typed = [
        _typed_value(F.col("e." + path), kind).alias(name)
        for name, path, kind in LISTING_COLUMNS if name in wanted
    ]
    return exploded.select("file_name", "extracted_date", "readable_date", "position", *carried, *typed)


def apply_listing_defaults(df: DataFrame) -> DataFrame:
    """NULL ``exterior`` and parking flag mean false."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(False))
                           for c in ("exterior", "isparkingspaceincludedinprice") if c in df.columns})


def listing_history(pages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One cleaned row per listing and capture, with its quarter ``period`` and the
    chosen listing columns (all by default); only those are parsed and shuffled.

    When a listing appears several times in one capture (repeated in a page,
    or in overlapping circles), the sighting from the smallest file name, then
    the lowest position, wins. The pick is a grouped ``min_by`` so that it is
    combined map-side before the shuffle, even for a hot listing.
    """
    names = [c for c in LISTING_COLUMN_NAMES if columns is None or c in columns or c == "property_code"]
    s = typed_sightings(pages, names)
    values = F.struct(*[F.col(c) for c in names if c != "property_code"],
                      F.col("readable_date"))
    picked = s.groupBy("property_code", "extracted_date").agg(
        F.min_by(values, F.struct("file_name", "position")).alias("v"))
    flat = picked.select("property_code", "v.*", "extracted_date")
    out = apply_listing_defaults(flat).withColumn("period", quarter_end_period("readable_date"))
    return out.select(*names, "extracted_date", "readable_date", "period")


def latest_known(col: str, order: Column) -> Column:
    """The value of ``col`` at the greatest ``order`` among rows where it is
    not NULL."""
    return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), order)).alias(col)


def listing_latest_values(pages: DataFrame, extra: bool = False) -> DataFrame:
    """One row per listing with each column's latest non-NULL value, ordering
    sightings by capture time, then file name, then position. With ``extra``,
    also ``first_capture`` and ``last_capture``."""
    s = typed_sightings(pages)
    order = F.struct("readable_date", "file_name", "position")
    aggs = [latest_known(c, order) for c in LISTING_COLUMN_NAMES if c != "property_code"]
    if extra:
        aggs += [F.min("readable_date").alias("first_capture"),
                 F.max("readable_date").alias("last_capture")]
    return s.groupBy("property_code").agg(*aggs)


def listing_snapshot(pages: DataFrame, keep_last_capture: bool = False) -> DataFrame:
    """The cleaned per-listing snapshot: latest known values, ``status``
    defaulted to ``original``, flags defaulted to false, and listings whose
    floor is still unknown removed."""
    latest = listing_latest_values(pages, extra=keep_last_capture)
    out = apply_listing_defaults(latest) \
        .withColumn("status", F.coalesce(F.col("status"), F.lit("original"))) \
        .where(F.col("floor").isNotNull())
    cols = list(LISTING_COLUMN_NAMES) + (["last_capture"] if keep_last_capture else [])
    return out.select(*cols)
