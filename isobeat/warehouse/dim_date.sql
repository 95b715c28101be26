SELECT DISTINCT (cal_year - 2011) * 12 + cal_month AS date_id, cal_year AS year, cal_month AS month,
    ['Winter', 'Spring', 'Summer', 'Autumn'][cal_month % 12 // 3 + 1] AS season
FROM calendar_months
WHERE cal_year IS NOT NULL AND cal_month BETWEEN 1 AND 12
