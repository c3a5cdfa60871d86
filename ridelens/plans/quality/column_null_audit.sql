WITH declared AS (
    SELECT 'rides' AS table_name, column_name FROM (DESCRIBE rides)
    UNION ALL
    SELECT 'drivers', column_name FROM (DESCRIBE drivers)
    UNION ALL
    SELECT 'riders', column_name FROM (DESCRIBE riders)
    UNION ALL
    SELECT 'ride_reviews', column_name FROM (DESCRIBE ride_reviews)
    UNION ALL
    SELECT 'joined_all', column_name FROM (DESCRIBE joined_all)
),
cells AS (
    SELECT 'rides' AS table_name, * FROM (SELECT NOT cancelled AS completed, COLUMNS(*) IS NULL FROM rides)
    UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE completed)))
    UNION ALL
    SELECT 'drivers', * FROM (SELECT NULL::BOOLEAN AS completed, COLUMNS(*) IS NULL FROM drivers)
    UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE completed)))
    UNION ALL
    SELECT 'riders', * FROM (SELECT NULL::BOOLEAN AS completed, COLUMNS(*) IS NULL FROM riders)
    UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE completed)))
    UNION ALL
    SELECT 'ride_reviews', * FROM (SELECT NULL::BOOLEAN AS completed, COLUMNS(*) IS NULL FROM ride_reviews)
    UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE completed)))
    UNION ALL
    SELECT 'joined_all', * FROM (SELECT NOT cancelled AS completed, COLUMNS(*) IS NULL FROM joined_all)
    UNPIVOT (missing FOR column_name IN (COLUMNS(* EXCLUDE completed)))
)
SELECT table_name, column_name, count(missing) AS n_rows, count(*) FILTER (missing) AS n_null,
       CASE WHEN table_name IN ('rides', 'joined_all')
            THEN count(*) FILTER (missing AND completed) END AS n_null_completed
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
