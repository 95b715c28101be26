WITH cells AS (
    SELECT feed, unnest(['tmax', 'tmin', 'af', 'rain', 'sun']) AS measure,
        unnest([tmax, tmin, af, rain, if(sun_column = 'f10', replace(f10, '$', ''), sun)]) AS cell
    FROM station_readings LEFT JOIN station_feeds USING (feed)
),
kinds AS (
    SELECT feed, measure, trim(cell, ' ') AS t, rtrim(t, '*#$') AS bare, CASE
        WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(bare AS DOUBLE)) THEN if(t = bare, 'number', 'marked')
        WHEN t = '---' THEN 'missing'
        WHEN coalesce(t, '') = '' THEN 'blank'
        ELSE 'junk'
    END AS kind
    FROM cells
)
SELECT feed, measure,
    count(*) FILTER (kind = 'number') AS number_count,
    count(*) FILTER (kind = 'missing') AS missing_count,
    count(*) FILTER (kind = 'blank') AS blank_count,
    count(*) FILTER (kind = 'marked') AS marked_count,
    count(*) FILTER (kind = 'junk') AS junk_count,
    min(try_cast(t AS DOUBLE)) FILTER (kind = 'number') AS min_value,
    max(try_cast(t AS DOUBLE)) FILTER (kind = 'number') AS max_value
FROM kinds
GROUP BY ALL
