SELECT grant_year, count(*) AS n FROM patents
WHERE grant_year IS NULL OR NOT contains(grant_year, 'GYEAR') GROUP BY 1
