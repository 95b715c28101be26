"""Parse local authority boundaries from newline-delimited GeoJSON."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from isobeat.functions.shapes import rings, vertices

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Geometry and coordinates are first read as strings, since nesting depth depends on the type.
_PROPERTIES_SCHEMA = "struct<objectid bigint, lad17cd string, lad17nm string>"
_FEATURE_SCHEMA = f"struct<properties {_PROPERTIES_SCHEMA}, geometry string>"
_GEOMETRY_SCHEMA = "type string, coordinates string"
_COORDINATES_SCHEMA = "array<array<array<array<double>>>>"


def parse_features(lines: DataFrame) -> DataFrame:
    """Parse each line into the raw boundary table's columns and a validation ``status``.

    A feature requires an integer ``objectid``. It is 'withdrawn' if it has no geometry, and 'ok'
    if it has a Polygon or MultiPolygon of closed rings with four or more positions. Any other line
    is 'rejected' and retains only its line number and ``feature_text``.
    """
    # Spark ignores trailing content after a JSON value, so wrap the line and append a sentinel
    # field that parses only if the line has no truncation or trailing content. A malformed line
    # could close one wrapper itself, but not both the array and the object wrapper.
    array_json = concat(lit('{"values":['), "feature_text", lit('],"complete":true}'))
    parsed_line = from_json(
        array_json,
        f"values array<{_FEATURE_SCHEMA}>, complete boolean",
        _STRICT_JSON_OPTIONS,
    )
    object_json = concat(lit('{"value":'), "feature_text", lit(',"complete":true}'))
    is_complete = from_json(object_json, "complete boolean", _STRICT_JSON_OPTIONS)[
        "complete"
    ]
    is_single_value = (
        is_complete & col("line.complete") & (array_size("line.values") == 1)
    )
    parsed_features = (
        lines.withColumn("line", parsed_line)
        .withColumn("feature", when(is_single_value, get("line.values", 0)))
        .select("*", "feature.properties.*", "feature.geometry")
        .withColumn(
            "parts", from_json("geometry", _GEOMETRY_SCHEMA, _STRICT_JSON_OPTIONS)
        )
        .withColumn("shape", _parse_shape(col("parts.type"), col("parts.coordinates")))
    )

    is_feature = isnotnull("objectid")
    status_expr = (
        when(is_feature & isnull("geometry"), "withdrawn")
        .when(is_feature & _is_valid_shape(col("shape")), "ok")
        .otherwise("rejected")
    )
    status = col("status")
    property_cols = ("objectid", "lad17cd", "lad17nm")
    return parsed_features.withColumn("status", status_expr).select(
        "line_no",
        "status",
        *(when(status != "rejected", col(name)).alias(name) for name in property_cols),
        when(status == "ok", col("shape")).alias("spatial_obj"),
        when(status == "rejected", col("feature_text")).alias("feature_text"),
    )


def _parse_shape(geometry_type: Column, coordinates: Column) -> Column:
    multipolygon_json = when(geometry_type == "MultiPolygon", coordinates).when(
        geometry_type == "Polygon", concat(lit("["), coordinates, lit("]"))
    )

    def to_vertex(position: Column) -> Column:
        return struct(get(position, 0).alias("lon"), get(position, 1).alias("lat"))

    return transform(
        from_json(multipolygon_json, _COORDINATES_SCHEMA, _STRICT_JSON_OPTIONS),
        lambda polygon: transform(polygon, lambda ring: transform(ring, to_vertex)),
    )


def _is_valid_shape(shape: Column) -> Column:
    def is_closed(ring: Column) -> Column:
        size = array_size(ring)
        return (size >= 4) & (get(ring, 0) == get(ring, size - 1))

    return (
        (array_size(shape) > 0)
        & forall(shape, lambda polygon: array_size(polygon) > 0)
        & forall(rings(shape), is_closed)
        & forall(
            vertices(shape), lambda vertex: isnotnull(vertex["lon"] + vertex["lat"])
        )
    )
