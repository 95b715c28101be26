WITH main_forces AS (
    SELECT boundary_id, falls_within AS main_force
    FROM wide_facts
    GROUP BY boundary_id, falls_within
    QUALIFY row_number() OVER (PARTITION BY boundary_id ORDER BY count(*) DESC, falls_within) = 1
)
SELECT boundary_id, count(*) AS crime_count, main_force,
    count(*) FILTER (falls_within = main_force) / count(*) AS main_share,
    count(DISTINCT reported_by) AS reporting_forces,
    count(*) FILTER (lower(reported_by) != lower(main_force)) AS outside_reports,
    count(*) FILTER (lower(reported_by) != lower(falls_within)) AS handed_over
FROM wide_facts JOIN main_forces USING (boundary_id)
GROUP BY boundary_id, main_force
