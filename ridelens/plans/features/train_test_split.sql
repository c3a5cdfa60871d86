WITH drawn AS (
    SELECT DISTINCT ride_id,
           ('0x' || left(md5('12345:' || ride_id), 8))::BIGINT / 4294967296 < 0.8 AS training,
           ('0x' || left(md5('54321:' || ride_id), 8))::BIGINT / 4294967296 AS tuning_draw
    FROM joined_all
    WHERE NOT cancelled
)
SELECT ride_id,
       CASE WHEN training THEN 'train' ELSE 'test' END AS split_name,
       CASE WHEN training AND tuning_draw < 0.75 THEN 'fit' WHEN training THEN 'validation' END AS holdout_role,
       CASE WHEN training THEN floor(3 * tuning_draw)::INT END AS fold
FROM drawn
