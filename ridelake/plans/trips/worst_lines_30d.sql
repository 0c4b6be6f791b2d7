-- uses: trip_otp_daily
SELECT (row_number() OVER (ORDER BY round(avg(otp_pct), 6), line_id))::int AS posicao, line_id,
       avg(otp_pct) AS media_otp
FROM trip_otp_daily
WHERE trip_date >= DATE '2026-01-31' - 30 AND atraso_medio_min IS NOT NULL
GROUP BY line_id
QUALIFY posicao <= 10
