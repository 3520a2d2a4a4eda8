SELECT *, count(*) AS copies FROM patents GROUP BY ALL
