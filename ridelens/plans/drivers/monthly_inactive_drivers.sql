WITH dated AS (
    SELECT DISTINCT date_trunc('month', date_time)::DATE AS month_start, driver_id
    FROM rides
    WHERE date_time IS NOT NULL
),
active AS (SELECT * FROM dated WHERE driver_id IN (SELECT id FROM drivers)),
lapsed AS (
    SELECT (month_start + INTERVAL 1 MONTH)::DATE AS month_start, driver_id FROM active
    EXCEPT
    SELECT month_start, driver_id FROM active
)
SELECT month_start,
       (SELECT count(*) FROM active WHERE active.month_start = months.month_start) AS n_active,
       (SELECT count(*) FROM drivers)
           - (SELECT count(*) FROM active WHERE active.month_start = months.month_start) AS n_inactive,
       (SELECT count(*) FROM lapsed WHERE lapsed.month_start = months.month_start) AS n_lapsed
FROM (SELECT DISTINCT month_start FROM dated) AS months
