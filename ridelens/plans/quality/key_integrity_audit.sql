WITH uses AS (
    SELECT 'rides.driver_id' AS link, driver_id AS id FROM rides
    UNION ALL SELECT 'rides.rider_id', rider_id FROM rides
    UNION ALL SELECT 'ride_reviews.ride_id', ride_id FROM ride_reviews
),
targets AS (
    SELECT 'rides.driver_id' AS link, id FROM drivers
    UNION SELECT 'rides.rider_id', id FROM riders
    UNION SELECT 'ride_reviews.ride_id', id FROM rides
),
orphans AS (SELECT * FROM uses ANTI JOIN targets USING (link, id) WHERE id IS NOT NULL),
unused AS (SELECT * FROM targets ANTI JOIN uses USING (link, id)),
loads AS (SELECT link, id, count(id) AS n FROM uses GROUP BY ALL)
SELECT link,
       (SELECT count(*) FROM uses WHERE link = links.link) AS n_rows,
       (SELECT count(*) FROM uses WHERE link = links.link AND id IS NULL) AS n_null,
       (SELECT count(*) FROM orphans WHERE link = links.link) AS n_orphan_rows,
       (SELECT count(DISTINCT id) FROM orphans WHERE link = links.link) AS n_orphan_keys,
       (SELECT count(*) FROM unused WHERE link = links.link) AS n_unused_ids,
       (SELECT coalesce(max(n), 0) FROM loads WHERE link = links.link) AS max_rows_per_key
FROM (VALUES ('rides.driver_id'), ('rides.rider_id'), ('ride_reviews.ride_id')) AS links (link)
