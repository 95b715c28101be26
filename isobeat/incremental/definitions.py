"""SQL definitions that span the default editions, computing each edition as a full build."""

from isobeat.definitions import standalone_sql

_BEFORE_CUTOFF_SQL = "FROM {} WHERE epoch(received_at) < epoch(DATE '2016-01-01')"
_CRIMES_WITH_FILES_SQL = f"""
    FROM street_crimes
    UNION ALL BY NAME
    FROM ({standalone_sql("import_incident_files")}) WHERE status = 'ok'
"""

# Queries that override the raw input tables for each edition.
EDITION_INPUTS = {
    1: {
        name: _BEFORE_CUTOFF_SQL.format(name)
        for name in ("street_crimes", "station_readings")
    },
    2: {"street_crimes": _CRIMES_WITH_FILES_SQL},
    3: {
        "street_crimes": _CRIMES_WITH_FILES_SQL,
        "la_boundaries": standalone_sql("revised_boundaries"),
    },
}


def _union_editions_sql(name: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT {edition} AS edition, * FROM ({standalone_sql(name, inputs)})"
        for edition, inputs in EDITION_INPUTS.items()
    )


EDITION_REPORTS_SQL = _union_editions_sql("area_type_totals")

COUNT_RESTATEMENTS_SQL = f"""
WITH counts AS MATERIALIZED ({_union_editions_sql("fact_counts")}),
earlier AS (SELECT * REPLACE (edition + 1 AS edition) FROM counts WHERE edition < 3),
sides AS (
    SELECT *, true AS is_earlier FROM earlier
    UNION ALL
    SELECT *, false FROM counts SEMI JOIN earlier USING (edition, date_id)
)
SELECT edition, boundary_id, date_id, lower(crime_type) AS crime_type,
    sum(if(is_earlier, crime_count, 0))::BIGINT AS count_before,
    sum(if(is_earlier, 0, crime_count))::BIGINT AS count_after
FROM sides
GROUP BY 1, 2, 3, 4
HAVING count_before != count_after
"""
