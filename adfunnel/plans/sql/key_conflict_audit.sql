SELECT snum, count(DISTINCT name) AS name_count, count(name) AS record_count
FROM employee GROUP BY snum
