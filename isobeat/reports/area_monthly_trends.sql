WITH months AS (
    SELECT b.boundary_id, d.date_id, count(crime_id) AS crime_count
    FROM dim_boundary b
    JOIN dim_date d ON true
    LEFT JOIN studied_incidents i ON i.boundary_id = b.boundary_id AND i.date_id = d.date_id
    GROUP BY ALL
),
compared AS (
    SELECT m.boundary_id, m.date_id, m.crime_count,
        max(p.crime_count) FILTER (p.date_id = m.date_id - 12) AS count_year_before,
        if(count(p.date_id) = 12, avg(p.crime_count), NULL) AS trailing_mean
    FROM months m
    LEFT JOIN months p
        ON p.boundary_id = m.boundary_id AND p.date_id BETWEEN m.date_id - 12 AND m.date_id - 1
    GROUP BY m.boundary_id, m.date_id, m.crime_count
)
SELECT *, coalesce(crime_count >= 5 AND crime_count > 2 * trailing_mean, false) AS is_spike
FROM compared
