-- uses: silver_gps
WITH days AS (
    SELECT line_id AS linha, data, count(*) AS n,
           count(*) FILTER (speed_kmh > 10 AND status != 'out_of_service') AS good
    FROM silver_gps
    WHERE NOT is_outlier
    GROUP BY ALL
)
SELECT today.linha, today.data, today.n AS leituras, 100 * today.good / today.n AS otp_pct,
       100 * sum(recent.good) / sum(recent.n) AS otp_7d, count(*) AS dias_7d,
       100 * today.good / today.n - 100 * earlier.good / earlier.n AS variacao_semanal
FROM days AS today
JOIN days AS recent ON recent.linha = today.linha AND recent.data BETWEEN today.data - 6 AND today.data
LEFT JOIN days AS earlier ON earlier.linha = today.linha AND earlier.data = today.data - 7
GROUP BY ALL
