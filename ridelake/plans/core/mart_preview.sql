-- uses: kpi_daily
SELECT (row_number() OVER (ORDER BY data DESC, linha, tipo_veiculo NULLS LAST))::int AS posicao, *
FROM kpi_daily
QUALIFY posicao <= 5
