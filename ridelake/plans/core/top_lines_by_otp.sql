-- uses: kpi_daily
WITH coarse AS (SELECT * REPLACE (round(otp_pct::decimal(5, 2), 1)::double AS otp_pct) FROM kpi_daily)
SELECT (row_number() OVER (ORDER BY otp_pct DESC, data DESC, linha, tipo_veiculo NULLS LAST))::int AS posicao,
       linha, data, veiculos_ativos, otp_pct, classificacao_otp
FROM coarse
QUALIFY posicao <= 10
