WITH lagged AS (
    SELECT *, (year(received_at) - 2011) * 12 + month(received_at) - date_id AS months
    FROM parsed_incidents
)
SELECT date_trunc('week', received_at)::DATE AS week_start, lower(reported_by) AS reported_by,
    count(*) AS row_count, count(*) FILTER (months > 2) AS late_count,
    count(*) FILTER (months IS NULL) AS undated_count,
    count(*) FILTER (NOT has_point) AS unlocated_count, max(months)::INTEGER AS max_lag_months
FROM lagged
GROUP BY ALL
