-- uses: demand_hourly
SELECT periodo, sum(total_validacoes)::bigint AS total, round(avg(receita_total) + 1e-10, 2) AS receita_media,
       (row_number() OVER (ORDER BY total DESC, periodo))::int AS posicao
FROM demand_hourly
GROUP BY periodo
