WITH records AS (
    SELECT line_id,
           list_transform(
               regexp_extract_all(line_text || ',', '(?s)("(?:[^"\\]|\\.)*"|[^,]*),', 1),
               lambda field: nullif(
                   CASE WHEN regexp_full_match(field, '(?s)"(?:[^"\\]|\\.)*"')
                        THEN regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g')
                        ELSE field END,
                   '')
           ) AS fields
    FROM upload_lines
    WHERE line_no <> 1 AND NOT regexp_full_match(line_text, ' *')
),
typed AS (
    SELECT line_id, fields,
           CASE WHEN regexp_full_match(fields[1], '[+-]?\d+') THEN try_cast(fields[1] AS BIGINT) END AS ride_id,
           CASE WHEN regexp_full_match(fields[2], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(fields[2], '%Y-%m-%d %H:%M:%S') END AS rated_at,
           CASE WHEN regexp_full_match(fields[3], '[+-]?\d+') THEN try_cast(fields[3] AS INT) END AS star_rating,
           CASE WHEN regexp_full_match(fields[4], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(fields[4] AS DOUBLE)) THEN fields[4]::DOUBLE END AS tip,
           CASE lower(fields[5]) WHEN 'true' THEN true WHEN 'false' THEN false END AS verified,
           fields[6] AS area_code,
           fields[7] AS remark
    FROM records
)
SELECT * EXCLUDE (fields),
       len(fields) <> 7
       OR (fields[1] IS NOT NULL AND ride_id IS NULL)
       OR (fields[2] IS NOT NULL AND rated_at IS NULL)
       OR (fields[3] IS NOT NULL AND star_rating IS NULL)
       OR (fields[4] IS NOT NULL AND tip IS NULL)
       OR (fields[5] IS NOT NULL AND verified IS NULL) AS malformed
FROM typed
