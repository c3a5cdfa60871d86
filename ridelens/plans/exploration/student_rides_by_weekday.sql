SELECT sex,
       nullif(count(*) FILTER (dayname(date_time) = 'Sunday'), 0) AS sunday,
       nullif(count(*) FILTER (dayname(date_time) = 'Monday'), 0) AS monday,
       nullif(count(*) FILTER (dayname(date_time) = 'Tuesday'), 0) AS tuesday,
       nullif(count(*) FILTER (dayname(date_time) = 'Wednesday'), 0) AS wednesday,
       nullif(count(*) FILTER (dayname(date_time) = 'Thursday'), 0) AS thursday,
       nullif(count(*) FILTER (dayname(date_time) = 'Friday'), 0) AS friday,
       nullif(count(*) FILTER (dayname(date_time) = 'Saturday'), 0) AS saturday,
       nullif(count(*) FILTER (date_time IS NULL), 0) AS no_time
FROM rides JOIN riders ON rider_id = riders.id
WHERE student AND sex IS NOT NULL
GROUP BY sex
