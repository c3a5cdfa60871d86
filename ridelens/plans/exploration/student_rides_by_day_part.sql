SELECT sex,
       nullif(count(*) FILTER (hour(date_time) BETWEEN 6 AND 12), 0) AS morning,
       nullif(count(*) FILTER (hour(date_time) BETWEEN 13 AND 18), 0) AS afternoon,
       nullif(count(*) FILTER (hour(date_time) BETWEEN 19 AND 23), 0) AS evening,
       nullif(count(*) FILTER (hour(date_time) < 6 OR date_time IS NULL), 0) AS midnight
FROM rides JOIN riders ON rider_id = riders.id
WHERE student AND sex IS NOT NULL
GROUP BY sex
