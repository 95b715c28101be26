WITH months AS (
    SELECT r.reported_by, d.date_id, count(crime_id) AS n
    FROM dim_reported_by r
    JOIN dim_date d ON r.reported_by != ''
    LEFT JOIN parsed_incidents i
        ON lower(i.reported_by) = lower(r.reported_by) AND i.date_id = d.date_id
    GROUP BY ALL
),
silent AS (
    SELECT *, date_id - row_number() OVER (PARTITION BY reported_by ORDER BY date_id) AS run
    FROM months
    WHERE n = 0
),
runs AS (
    SELECT reported_by, min(date_id) AS first_date_id, max(date_id) AS last_date_id,
        count(*)::INTEGER AS month_count
    FROM silent
    GROUP BY reported_by, run
)
SELECT r.*, b.n AS count_before, a.n AS count_after
FROM runs r
LEFT JOIN months b ON b.reported_by = r.reported_by AND b.date_id = first_date_id - 1
LEFT JOIN months a ON a.reported_by = r.reported_by AND a.date_id = last_date_id + 1
