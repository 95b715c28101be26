"""Read weather station files, one per feed, from ``<layout>/station=<feed>/``.

The layout, ``sun`` or ``f10``, is the name of the sunshine column. The feed name appears only in
the path, and any ``name=value`` partition directories above it are ignored. Each layout is read in
a single scan, regardless of the number of stations.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from isobeat.operators.frames import union_all
from isobeat.operators.joins import semi_join
from isobeat.sources.delimited import read_delimited
from isobeat.sources.schemas import READING_FIELDS, TEXT, make_schema
from isobeat.storage.files import Location

LAYOUTS = ("sun", "f10")
FEED_FOLDER = "station"


def read_station_files(input_dir: str, feeds: DataFrame) -> DataFrame:
    """Read the raw rows of active feeds, adding ``feed`` and naming the sunshine column ``sun``."""
    spark = feeds.sparkSession

    def read_layout(layout: str) -> DataFrame:
        path = f"{input_dir}/{layout}"
        schema = make_schema(**READING_FIELDS, **{layout: TEXT, FEED_FOLDER: TEXT})
        readings = read_delimited(
            spark, [path] if Location(spark, path).exists() else [], schema
        )
        # An empty partition value is read back as null.
        feed = coalesce(FEED_FOLDER, lit(""))
        return readings.select(
            feed.alias("feed"), *READING_FIELDS, col(layout).alias("sun")
        )

    return semi_join(
        union_all(map(read_layout, LAYOUTS)), feeds.filter("in_use"), "feed"
    )
