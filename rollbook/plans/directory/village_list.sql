SELECT area AS village, count(*) AS schools FROM schools GROUP BY area
