WITH lines AS (
    SELECT *,
           list_transform(
               regexp_extract_all(line_text || ',', '(?s)("(?:[^"\\]|\\.)*"|[^,]*),', 1),
               lambda field: nullif(
                   CASE WHEN regexp_full_match(field, '(?s)"(?:[^"\\]|\\.)*"')
                        THEN regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g')
                        ELSE field END,
                   '')
           ) AS fields
    FROM upload_lines
),
header AS (
    SELECT unnest(range(len(fields)))::INT AS column_index, unnest(fields) AS name
    FROM (SELECT fields FROM lines WHERE line_no = 1 ORDER BY line_id LIMIT 1)
),
cells AS (
    SELECT unnest(range(len(fields)))::INT AS column_index, unnest(fields) AS cell
    FROM lines
    WHERE line_no <> 1 AND NOT regexp_full_match(line_text, ' *')
),
inferred AS (
    SELECT column_index, count(*) AS n,
           CASE WHEN bool_and(regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS INT) IS NOT NULL) THEN 'int'
                WHEN bool_and(regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL)
                THEN 'bigint'
                WHEN bool_and(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                              AND isfinite(try_cast(cell AS DOUBLE)) IS TRUE) THEN 'double'
                WHEN bool_and(regexp_full_match(cell, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                              AND try_strptime(cell, '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN 'timestamp'
                WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean' END AS type_name
    FROM cells
    WHERE cell IS NOT NULL
    GROUP BY column_index
)
SELECT column_index, coalesce(name, '') AS column_name,
       coalesce(type_name, 'string') AS inferred_type, coalesce(n, 0) AS n_filled
FROM header LEFT JOIN inferred USING (column_index)
