-- uses: kpi_daily
SELECT classificacao_otp, count(*) AS linhas, round(favg(otp_pct) + 1e-9, 1) AS otp_medio
FROM kpi_daily
GROUP BY ALL
