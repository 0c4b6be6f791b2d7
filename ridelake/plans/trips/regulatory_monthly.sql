-- uses: kpi_daily
WITH observed AS (
    SELECT date_trunc('month', data)::date AS mes, linha, sum(total_leituras)::bigint AS leituras,
           sum(otp_pct * total_leituras) / sum(total_leituras) AS otp_pct,
           count(DISTINCT data) FILTER (classificacao_otp = 'BOM') AS bom,
           count(DISTINCT data) FILTER (classificacao_otp = 'REGULAR') AS regular,
           count(DISTINCT data) FILTER (classificacao_otp = 'CRITICO') AS critico
    FROM kpi_daily
    GROUP BY ALL
), sold AS (
    SELECT date_trunc('month', trip_date)::date AS mes, line_id AS linha, count(*) AS viagens,
           sum(passengers)::bigint AS passageiros, sum(fare_paid) FILTER (fare_paid >= 0) AS receita
    FROM trips
    WHERE line_id IS NOT NULL
    GROUP BY ALL
)
SELECT mes, linha, coalesce(leituras, 0) AS leituras, otp_pct, coalesce(bom, 0) AS dias_bom,
       coalesce(regular, 0) AS dias_regular, coalesce(critico, 0) AS dias_critico, coalesce(viagens, 0) AS viagens,
       coalesce(passageiros, 0) AS passageiros, coalesce(receita, 0) AS receita
FROM observed FULL JOIN sold USING (mes, linha)
