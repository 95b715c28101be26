WITH numbered AS (
    SELECT *,
        date_id - dense_rank() OVER (PARTITION BY feed, longitude, latitude ORDER BY date_id) AS run
    FROM parsed_readings
    WHERE has_point AND month BETWEEN 1 AND 12
),
runs AS (
    SELECT feed, longitude, latitude, min(date_id) AS first_date_id, max(date_id) AS last_date_id,
        count(DISTINCT date_id)::INTEGER AS month_count, count(*) AS reading_count
    FROM numbered
    GROUP BY feed, longitude, latitude, run
)
SELECT *, lead(first_date_id) OVER (PARTITION BY feed, longitude, latitude ORDER BY first_date_id)
    - last_date_id - 1 AS gap_after
FROM runs
