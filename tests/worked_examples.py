"""Complete, hand-calculated expected results for the two small datasets in ``test_by_hand``."""

from datetime import UTC, date, datetime
from math import asin, atanh, cos, radians, sin, sqrt

MARCH = datetime(2014, 3, 20, tzinfo=UTC)
APRIL = datetime(2014, 4, 20, tzinfo=UTC)
FORCE = "North Force"
BURGLARY = "Burglary"
THEFT = "Other theft"
STREET = (-0.9, 51.1)
BORDER = (1, 51.5)
FLOOD = (-0.9, 51.12)
SITE_A, SITE_B = (-0.5, 51.5), (1.5, 51.5)
# Burglary counts by month in 2014. January has date id 37, and May has no weather data.
FACT_COUNTS_BY_MONTH = {1: 2, 2: 4, 3: 6, 4: 20}
BURGLARIES = FACT_COUNTS_BY_MONTH | {5: 1}


def haversine_m(point1, point2):
    lon1, lat1, lon2, lat2 = map(radians, (*point1, *point2))
    lon_term = cos(lat1) * cos(lat2) * sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_008.8 * asin(sqrt(sin((lat2 - lat1) / 2) ** 2 + lon_term))


def east_west_distance_m(delta_lon):
    """Return the distance in metres between points ``delta_lon`` degrees apart at the sites' latitude."""
    return haversine_m((0, 51.5), (delta_lon, 51.5))


def strip_area_km2(latitude):
    """Return the WGS 84 area of a one-degree longitude strip from the equator to ``latitude``."""
    e = sqrt(0.00669437999014)
    sin_lat = sin(radians(latitude))
    area_factor = sin_lat / (1 - (e * sin_lat) ** 2) + atanh(e * sin_lat) / e
    return 6378.137**2 * (1 - e**2) * radians(1) * area_factor / 2


BOX_KM2 = strip_area_km2(52) - strip_area_km2(51)

FIVE_MONTH_RESULTS = {
    "clean_boundaries": [
        (area_id, f"A{area_id}", f"Area {area_id}", 1, 1, 5)
        for area_id in (1, 2, 3, 327)
    ],
    "dim_reported_by": [(1, FORCE)],
    "dim_falls_within": [(1, FORCE)],
    "incident_areas": [
        *(
            (1, 2014, m, *STREET, BURGLARY)
            for m, n in BURGLARIES.items()
            for _ in range(n)
        ),
        *((area_id, 2014, 2, *BORDER, THEFT) for area_id in (2, 3)),
    ],
    "boundary_by_area_code": [(3, "l1", 2014, 2, THEFT, True)],
    "area_assignment_agreement": [
        (FORCE, "same", 1, 1 / 34),
        (FORCE, "shape_only", 33, 33 / 34),
    ],
    "area_lookup_audit": [
        (1, "Area 1", 1, 0, 0, None, None),
        (2, "Area 2", 0, 0, 0, "aera 2", 2),
        (3, "Area 3", 1, 0, 1, None, None),
        (327, "Area 327", 1, 0, 0, None, None),
    ],
    "area_sizes": [
        (1, BOX_KM2, -1, 51, 0, 52, 100_000 / BOX_KM2),
        (2, BOX_KM2, 0, 51, 1, 52, None),
        (3, BOX_KM2, 1, 51, 2, 52, 100_000 / BOX_KM2),
        (327, BOX_KM2, 2, 51, 3, 52, None),
    ],
    "area_station_distances": [
        (area_id, *site, delta_lon == 0, east_west_distance_m(delta_lon))
        for area_id, lon_deltas in {
            1: (0, 1.5),
            2: (0.5, 0.5),
            3: (1.5, 0),
            327: (2.5, 0.5),
        }.items()
        for site, delta_lon in zip((SITE_A, SITE_B), lon_deltas)
    ],
    # Area 2 is equidistant from both sites, so they tie for nearest.
    "area_stations": [
        (1, *SITE_A, True, 0, 4),
        (2, *SITE_A, False, east_west_distance_m(0.5), 4),
        (2, *SITE_B, False, east_west_distance_m(0.5), 1),
        (3, *SITE_B, True, 0, 1),
        (327, *SITE_B, False, east_west_distance_m(0.5), 1),
    ],
    "incident_nearest_station": [
        *(
            (*STREET, 36 + m, n, *SITE_A, haversine_m(STREET, SITE_A), m)
            for m, n in FACT_COUNTS_BY_MONTH.items()
        ),
        (*STREET, 41, 1, None, None, None, None),
        (*BORDER, 38, 1, *SITE_B, east_west_distance_m(0.5), 1.5),
    ],
    "station_activity_spans": [
        ("a", *SITE_A, 37, 40, 4, 4, None),
        ("b", *SITE_B, 38, 38, 1, 1, None),
    ],
    "nearest_station_error": [
        (*SITE_A, *SITE_B, east_west_distance_m(2), 1, -0.5, 0.5),
        (*SITE_B, *SITE_A, east_west_distance_m(2), 1, 0.5, 0.5),
    ],
    "weather_value_audit": [
        ("a", "tmax", 4, 0, 0, 0, 0, 1, 4),
        ("a", "tmin", 4, 0, 0, 0, 0, 1, 4),
        ("a", "af", 0, 0, 4, 0, 0, None, None),
        ("a", "rain", 0, 0, 4, 0, 0, None, None),
        ("a", "sun", 3, 1, 0, 0, 0, 1, 3),
        ("b", "tmax", 2, 0, 0, 0, 0, 1, 10),
        ("b", "tmin", 2, 0, 0, 0, 0, 2, 2),
        ("b", "af", 1, 0, 1, 0, 0, 32, 32),
        ("b", "rain", 1, 0, 1, 0, 0, -1, -1),
        ("b", "sun", 0, 0, 2, 0, 0, None, None),
    ],
    "force_data_quality": [(FORCE, 2014, 34, 32, 0, 0, 0, 33, 0, 32)],
    # The calendar covers date ids 0 to 86, except 18.
    "force_reporting_gaps": [
        (FORCE, 0, 17, 18, None, None),
        (FORCE, 19, 36, 18, None, 2),
        (FORCE, 42, 86, 45, 1, None),
    ],
    "repeated_incident_groups": [
        (2014, 1, *STREET, FORCE, BURGLARY, 2, 1, 0),
        *(
            (2014, m, *STREET, FORCE, BURGLARY, n, 0, n)
            for m, n in ((2, 4), (3, 6), (4, 20))
        ),
    ],
    "crime_label_timeline": [
        ("bicycle theft", "other theft", 38, 38, 1, 1, 1),
        ("burglary", "burglary", 37, 41, 5, 33, 1),
    ],
    "audit_foreign_keys": [
        ("fact_incident", "dim_outcome", 33, 31, 0, 1),
        ("fact_incident", "dim_reported_by", 33, 0, 0, 0),
        ("fact_incident", "dim_falls_within", 33, 0, 0, 0),
        ("fact_incident", "dim_crime_type", 33, 0, 0, 0),
        ("fact_incident", "dim_weather", 33, 0, 0, 5),
        ("fact_incident", "dim_boundary", 33, 0, 0, 0),
        ("fact_incident", "dim_date", 33, 0, 0, 82),
        ("flood_events", "dim_date", 1, 0, 0, 85),
    ],
    "outcome_mix_by_force": [
        (FORCE, BURGLARY, None, 31, 31 / 33, 31 / 33),
        (FORCE, BURGLARY, "Closed", 1, 1 / 33, 1 / 33),
        (FORCE, BURGLARY, "Open", 1, 1 / 33, 1 / 33),
        (FORCE, THEFT, None, 1, 1, 1),
    ],
    "incident_heat_grid": [
        (4, -4, 204, 33, 1, BURGLARY),
        (32, -29, 1635, 33, 1, BURGLARY),
        (256, -231, 13081, 33, 1, BURGLARY),
        (4, 4, 206, 1, 1, THEFT),
        (32, 32, 1648, 1, 1, THEFT),
        (256, 256, 13184, 1, 1, THEFT),
    ],
    "repeat_location_hotspots": [(1, 1, *STREET, 33, 5, 1), (3, 1, *BORDER, 1, 1, 1)],
    # Severity is 5 for burglary and 4 for theft.
    "seasonal_crime_cube": [
        (year, *totals)
        for year in (2014, None)
        for totals in (
            ("Winter", BURGLARY, 6, 1, 5, 10 / 6),
            ("Winter", THEFT, 1, 1, 4, 1.5),
            ("Winter", None, 7, 2, 34 / 7, 11.5 / 7),
            ("Spring", BURGLARY, 26, 1, 5, 98 / 26),
            ("Spring", None, 26, 1, 5, 98 / 26),
            (None, BURGLARY, 32, 1, 5, 108 / 32),
            (None, THEFT, 1, 1, 4, 1.5),
            (None, None, 33, 2, 164 / 33, 109.5 / 33),
        )
    ],
    "monthly_share_of_year": [
        *(
            (1, BURGLARY, 2014, m, n, 32, n / 32, n)
            for m, n in FACT_COUNTS_BY_MONTH.items()
        ),
        (3, THEFT, 2014, 2, 1, 1, 1, 1),
    ],
    "crime_weather_correlation": [
        (BURGLARY, "average_temp", 0, 4, 28 / sqrt(5 * 200), 0),
        (BURGLARY, "average_temp", 1, 3, 16 / sqrt(2 * 152), 0),
        (BURGLARY, "hours_of_sun", 0, 3, 1, 0),
        (BURGLARY, "hours_of_sun", 1, 3, 16 / sqrt(2 * 152), 0),
        *((BURGLARY, "air_frost_days", lag, 0, None, 0) for lag in (0, 1)),
        *((BURGLARY, "rainfall", lag, 0, None, 0) for lag in (0, 1)),
        *((THEFT, "average_temp", lag, 1 - lag, None, 1) for lag in (0, 1)),
        *((THEFT, "hours_of_sun", lag, 0, None, 1) for lag in (0, 1)),
        *((THEFT, "air_frost_days", lag, 1 - lag, None, 1) for lag in (0, 1)),
        *((THEFT, "rainfall", lag, 1 - lag, None, 1) for lag in (0, 1)),
    ],
    # The six pairwise slopes between months are 2, 2, 2, 6, 8 and 14.
    "robust_temperature_slopes": [(1, BURGLARY, 6, 4), (3, THEFT, 0, None)],
    "stream_area_month_counts": [
        *(
            (1, 36 + m, "burglary", n, APRIL if m == 1 else MARCH)
            for m, n in BURGLARIES.items()
        ),
        (3, 38, "other theft", 1, MARCH),
    ],
    "stream_delivery_lateness": [
        (date(2014, 3, 17), "north force", 33, 0, 0, 0, 2),
        (date(2014, 4, 14), "north force", 1, 1, 0, 0, 3),
    ],
    "stream_flood_watch": [(1, "burglary", 4, haversine_m(STREET, FLOOD), MARCH)],
    "stream_crime_with_weather": [
        *((1, 36 + m, n, 1, m, None) for m, n in FACT_COUNTS_BY_MONTH.items()),
        (1, 41, 1, 0, None, None),
        (3, 38, 1, 1, 1.5, -1),
    ],
}

# Burglaries average 13 per month and increase by 2 per degree of temperature.
TWO_YEAR_RESULTS = {
    "weather_anomaly_slopes": [(1, BURGLARY, 24, 2)],
    "most_weather_sensitive_areas": [(BURGLARY, 1, 1, "Area 1", 24, 200 / 13)],
    "gradients_by_area_band": [
        ("density", 1, BURGLARY, 1, 2, 2, 200 / 13),
        ("deprivation", None, BURGLARY, 1, 2, 2, 200 / 13),
    ],
    "cross_force_reporting": [(1, 312, FORCE, 311 / 312, 2, 3, 2)],
    # The three adjacent areas deviate from their mean rate in the ratio 2 : -1 : -1.
    "crime_rate_autocorrelation": [
        (year, 3, 4, 3 / 4 * -2 / 6 if year in (2013, 2014) else None)
        for year in range(2010, 2019)
    ],
}
