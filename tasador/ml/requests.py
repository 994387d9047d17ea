"""Prediction requests: JSON bodies ``{"instances": [[8 numbers], ...]}``.

Bodies are parsed into the variant type so that a number written as text, a
null, a short instance or a body under another key can each be told apart
and quarantined with a reason, all in native expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.schemas import FEATURES

NUMBER_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def parse_requests(requests: DataFrame) -> DataFrame:
    """One row per request with ``instances`` (array of variants, NULL when
    the body is invalid) and ``body_error``."""
    v = F.try_parse_json("body")
    instances = F.try_variant_get(v, "$.instances", "array<variant>")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    error = F.when(v.isNull(), "unparseable_body") \
        .when(~is_object, "body_not_object") \
        .when(instances.isNull(), "no_instances_array")
    return requests.select("*", F.when(error.isNull(), instances).alias("instances"),
                           error.alias("body_error"))


def request_instances(parsed: DataFrame) -> DataFrame:
    """One row per instance of a valid body, with the 8 features as doubles
    and ``instance_error`` (NULL when valid)."""
    inst = parsed.where(F.col("body_error").isNull()).select(
        "request_id", F.posexplode("instances").alias("instance_index", "x"))
    values = F.try_variant_get("x", "$", "array<variant>")
    numeric = F.forall(values, lambda e: F.coalesce(F.schema_of_variant(e).rlike(NUMBER_KINDS),
                                                    F.lit(False)))
    error = F.when(values.isNull(), "instance_not_array") \
        .when(F.size(values) != len(FEATURES), "wrong_length") \
        .when(~numeric, "non_numeric_value")
    doubles = F.transform(values, lambda e: F.try_variant_get(e, "$", "double"))
    return inst.select("request_id", "instance_index", F.to_json("x").alias("instance"),
                       error.alias("instance_error"),
                       *[F.get(doubles, i).alias(f) for i, f in enumerate(FEATURES)])


def score_requests(requests: DataFrame, model):
    """(scored valid instances, quarantined bodies and instances)."""
    parsed = parse_requests(requests)
    inst = request_instances(parsed)
    valid = inst.where(F.col("instance_error").isNull()) \
        .select("request_id", "instance_index", *FEATURES)
    scored = model.transform(valid).select("request_id", "instance_index", *FEATURES, "prediction")
    bad_bodies = parsed.where(F.col("body_error").isNotNull()).select(
        "request_id", F.lit(None).cast("int").alias("instance_index"),
        F.col("body").alias("payload"), F.col("body_error").alias("reason"))
    bad_instances = inst.where(F.col("instance_error").isNotNull()).select(
        "request_id", "instance_index", F.col("instance").alias("payload"),
        F.col("instance_error").alias("reason"))
    return scored, bad_bodies.unionByName(bad_instances)
