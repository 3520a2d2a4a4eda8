SELECT stock_symbol AS symbol, substr(trade_date, 1, 7) AS year_month, CAST(sum(volume) AS BIGINT) AS total_volume,
       greatest(coalesce(max(CASE WHEN NOT isnan(high) THEN high END), 0.0), 0.0) AS max_high,
       CASE WHEN count(CASE WHEN volume > 300000 THEN 1 END) > 0
            THEN greatest(coalesce(max(CASE WHEN NOT isnan((CASE WHEN volume > 300000 THEN high END)) THEN (CASE WHEN volume > 300000 THEN high END) END), 0.0), 0.0) END AS max_high_heavy
FROM quotes WHERE stock_symbol <> 'stock_symbol' GROUP BY 1, 2
