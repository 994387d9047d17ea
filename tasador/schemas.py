"""Declared schemas of the sources and of the listing tables.

Declaring them keeps scans from inferring types, and lets ``from_json`` parse
only the fields a job needs (column pruning inside the JSON text).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Top-level fields of a search page, in feed order, with their landed types.
PAGE_ENVELOPE = T.StructType([
    T.StructField("elementList", T.StringType()),
    T.StructField("total", T.LongType()),
    T.StructField("totalPages", T.LongType()),
    T.StructField("upperRangePosition", T.LongType()),
    T.StructField("paginable", T.BooleanType()),
    T.StructField("summary", T.StringType()),
    T.StructField("alertName", T.StringType()),
])

# Fields the feed added later; they arrive as new top-level columns.
PAGE_LATER_FIELDS = T.StructType([
    T.StructField("actualPage", T.LongType()),
    T.StructField("hiddenResults", T.BooleanType()),
])

# Envelope columns of a landed page (everything but the file keys).
ENVELOPE_COLUMNS = ["elementList", "total", "totalPages", "upperRangePosition",
                    "paginable", "summary", "actualPage", "hiddenResults"]

# Cleaned listing columns: (column, JSON path inside the listing object, type).
# Paths are the feed's field names; nested ones are dotted.
LISTING_COLUMNS = [
    ("property_code", "propertyCode", "string"),
    ("address", "address", "string"),
    ("detailedtype", "detailedType.typology", "string"),
    ("district", "district", "string"),
    ("floor", "floor", "string"),
    ("municipality", "municipality", "string"),
    ("operation", "operation", "string"),
    ("propertytype", "propertyType", "string"),
    ("province", "province", "string"),
    ("status", "status", "string"),
    ("bathrooms", "bathrooms", "int"),
    ("rooms", "rooms", "int"),
    ("distance", "distance", "double"),
    ("latitude", "latitude", "double"),
    ("longitude", "longitude", "double"),
    ("price", "price", "double"),
    ("pricebyarea", "priceByArea", "double"),
    ("size", "size", "double"),
    ("exterior", "exterior", "boolean"),
    ("isparkingspaceincludedinprice", "parkingSpace.isParkingSpaceIncludedInPrice", "boolean"),
    ("newdevelopment", "newDevelopment", "boolean"),
    ("topplus", "topPlus", "boolean"),
]

LISTING_COLUMN_NAMES = [c for c, _, _ in LISTING_COLUMNS]

# 2018 sales: the 43 source columns with their types.
SALES_COLUMNS = [
    ("ASSETID", "string"), ("PERIOD", "bigint"), ("PRICE", "double"), ("UNITPRICE", "double"),
    ("CONSTRUCTEDAREA", "bigint"), ("ROOMNUMBER", "bigint"), ("BATHNUMBER", "bigint"),
    ("HASTERRACE", "bigint"), ("HASLIFT", "bigint"), ("HASAIRCONDITIONING", "bigint"),
    ("HASPARKINGSPACE", "bigint"), ("ISPARKINGSPACEINCLUDEDINPRICE", "bigint"),
    ("PARKINGSPACEPRICE", "double"), ("AMENITYID", "bigint"), ("HASNORTHORIENTATION", "bigint"),
    ("HASSOUTHORIENTATION", "bigint"), ("HASEASTORIENTATION", "bigint"),
    ("HASWESTORIENTATION", "bigint"), ("HASBOXROOM", "bigint"), ("HASWARDROBE", "bigint"),
    ("HASSWIMMINGPOOL", "bigint"), ("HASDOORMAN", "bigint"), ("HASGARDEN", "bigint"),
    ("ISDUPLEX", "bigint"), ("ISSTUDIO", "bigint"), ("ISINTOPFLOOR", "bigint"),
    ("CONSTRUCTIONYEAR", "bigint"), ("FLOORCLEAN", "bigint"), ("FLATLOCATIONID", "bigint"),
    ("CADCONSTRUCTIONYEAR", "bigint"), ("CADMAXBUILDINGFLOOR", "bigint"),
    ("CADDWELLINGCOUNT", "bigint"), ("CADASTRALQUALITYID", "bigint"), ("BUILTTYPEID_1", "bigint"),
    ("BUILTTYPEID_2", "bigint"), ("BUILTTYPEID_3", "bigint"), ("DISTANCE_TO_CITY_CENTER", "double"),
    ("DISTANCE_TO_METRO", "double"), ("DISTANCE_TO_CASTELLANA", "double"), ("LONGITUDE", "double"),
    ("LATITUDE", "double"), ("geometry", "array<double>"), ("region", "string"),
]


def _listing_parse_schema() -> T.StructType:
    """Every listing field the cleaned tables use, read as raw text so that a
    number written as text and a text written as a number both survive; the
    cast to the column type happens afterwards."""
    top: dict[str, T.DataType] = {}
    nested: dict[str, list[str]] = {}
    for _, path, _ in LISTING_COLUMNS:
        if "." in path:
            parent, child = path.split(".", 1)
            nested.setdefault(parent, []).append(child)
        else:
            top[path] = T.StringType()
    for parent, children in nested.items():
        top[parent] = T.StructType([T.StructField(c, T.StringType()) for c in children])
    return T.StructType([T.StructField(k, v) for k, v in top.items()])


LISTING_PARSE = _listing_parse_schema()
LISTING_ARRAY = T.ArrayType(LISTING_PARSE)

POINT = T.StructType([T.StructField("Lat", T.DoubleType()), T.StructField("Lon", T.DoubleType())])
POI_CATEGORIES = ["City_Center", "Metro", "Castellana", "Main_Avenue"]
POI_DOCUMENT = T.StructType([T.StructField(c, T.ArrayType(POINT)) for c in POI_CATEGORIES])

ZONE_RECORD = T.StructType([
    T.StructField("zone_id", T.StringType()),
    T.StructField("zone_name", T.StringType()),
    T.StructField("geometry", T.ArrayType(T.ArrayType(T.DoubleType()))),
])

# Model features, in order, and the label.
FEATURES = ["bathrooms", "isparking", "latitude", "longitude", "rooms", "size", "year", "quarter"]
LABEL = "price"


def ddl(columns: list[tuple[str, str]]) -> str:
    """``name type, ...`` DDL text of a column list."""
    return ", ".join(f"`{n}` {t}" for n, t in columns)
