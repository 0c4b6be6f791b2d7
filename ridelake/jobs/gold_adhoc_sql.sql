-- uses: kpi_daily, demand_hourly
WITH bus AS (
    SELECT data, count(DISTINCT linha) AS linhas,
           count(DISTINCT linha) FILTER (classificacao_otp = 'CRITICO') AS linhas_criticas
    FROM kpi_daily
    GROUP BY data
), rail AS (
    SELECT data, estacao AS estacao_mais_cheia, sum(total_validacoes)::bigint AS validacoes
    FROM demand_hourly
    GROUP BY data, estacao
    QUALIFY row_number() OVER (PARTITION BY data ORDER BY validacoes DESC, estacao) = 1
)
SELECT data, coalesce(linhas, 0) AS linhas, coalesce(linhas_criticas, 0) AS linhas_criticas,
       estacao_mais_cheia, validacoes
FROM bus FULL JOIN rail USING (data)
