SELECT sex,
       nullif(count(*) FILTER (month(date_time) = 1), 0) AS month_1,
       nullif(count(*) FILTER (month(date_time) = 2), 0) AS month_2,
       nullif(count(*) FILTER (month(date_time) = 3), 0) AS month_3,
       nullif(count(*) FILTER (month(date_time) = 4), 0) AS month_4,
       nullif(count(*) FILTER (month(date_time) = 5), 0) AS month_5,
       nullif(count(*) FILTER (month(date_time) = 6), 0) AS month_6,
       nullif(count(*) FILTER (month(date_time) = 7), 0) AS month_7,
       nullif(count(*) FILTER (month(date_time) = 8), 0) AS month_8,
       nullif(count(*) FILTER (month(date_time) = 9), 0) AS month_9,
       nullif(count(*) FILTER (month(date_time) = 10), 0) AS month_10,
       nullif(count(*) FILTER (month(date_time) = 11), 0) AS month_11,
       nullif(count(*) FILTER (month(date_time) = 12), 0) AS month_12,
       nullif(count(*) FILTER (date_time IS NULL), 0) AS no_time
FROM rides JOIN riders ON rider_id = riders.id
WHERE student AND sex IS NOT NULL
GROUP BY sex
