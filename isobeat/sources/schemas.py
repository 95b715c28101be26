"""Schema definitions for the raw tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SHAPE = ArrayType(ArrayType(ArrayType(make_schema(lon=DOUBLE, lat=DOUBLE))))

# Fields of a police force incident file, in order.
INCIDENT_FIELDS = {
    "crime_ref": TEXT,
    "crime_month": TEXT,
    "reported_by": TEXT,
    "falls_within": TEXT,
    "longitude": TEXT,
    "latitude": TEXT,
    "lsoa_code": TEXT,
    "crime_type": TEXT,
    "last_outcome_category": TEXT,
    "remarks": TEXT,
}

# Fields of a weather station file, in order. A sunshine column named sun or f10 follows them.
READING_FIELDS = {
    "longitude": DOUBLE,
    "latitude": DOUBLE,
    "area": TEXT,
    "yyyy": INT,
    "mm": INT,
    "tmax": TEXT,
    "tmin": TEXT,
    "af": TEXT,
    "rain": TEXT,
}

RAW_SCHEMAS = {
    "street_crimes": make_schema(**INCIDENT_FIELDS, received_at=TimestampType()),
    "crime_file_lines": make_schema(file_name=TEXT, line_no=LONG, line_text=TEXT),
    "station_readings": make_schema(
        feed=TEXT, **READING_FIELDS, sun=TEXT, f10=TEXT, received_at=TimestampType()
    ),
    "station_feeds": make_schema(
        feed=TEXT, fixed_label=TEXT, sun_column=TEXT, in_use=BooleanType()
    ),
    "la_boundaries": make_schema(
        objectid=LONG, lad17cd=TEXT, lad17nm=TEXT, spatial_obj=SHAPE
    ),
    "boundary_revisions": make_schema(line_no=LONG, feature_text=TEXT),
    "area_population": make_schema(area_name=TEXT, persons=LONG),
    "area_deprivation": make_schema(
        feature_code=TEXT,
        measurement=TEXT,
        indices_of_deprivation=TEXT,
        measure_value=TEXT,
    ),
    "lsoa_bridge": make_schema(lsoacode=TEXT, la_name=TEXT),
    "calendar_months": make_schema(cal_year=INT, cal_month=INT),
    "floods": make_schema(
        flood_id=LONG,
        place=TEXT,
        flood_month=INT,
        flood_year=INT,
        date_key=INT,
        longitude=DOUBLE,
        latitude=DOUBLE,
    ),
}
