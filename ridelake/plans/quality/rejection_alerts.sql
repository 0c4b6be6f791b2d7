-- uses: feed_verdicts
SELECT source AS fonte, landed_at::date AS landing_day, count(*) AS lidas, lidas - count(reason) AS escritas,
       count(reason) AS rejeitadas, 100 * rejeitadas / lidas AS taxa_rejeicao, rejeitadas * 20 > lidas AS alerta
FROM feed_verdicts
GROUP BY fonte, landing_day
