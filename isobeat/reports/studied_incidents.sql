-- The placed incidents of the areas and months under study.
SELECT *
FROM placed_incidents
SEMI JOIN dim_boundary USING (boundary_id)
SEMI JOIN dim_date USING (date_id)
