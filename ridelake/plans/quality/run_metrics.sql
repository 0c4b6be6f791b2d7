-- uses: feed_verdicts
SELECT source AS fonte, count(seq) AS lidas, count(*) FILTER (reason = 'null_required') AS rejeitadas_nulos,
       count(*) FILTER (reason = 'duplicate') AS rejeitadas_dedup,
       count(*) FILTER (starts_with(reason, 'bad_')) AS rejeitadas_outras,
       (SELECT count(*) FROM gps_verdicts AS gps
        WHERE source = 'gps_onibus' AND gps.seq = gps.first_seq AND speed_kmh > 120) AS outliers,
       lidas - count(reason) AS escritas, coalesce(100 * escritas / nullif(lidas, 0), 0) AS taxa_qualidade
FROM (VALUES ('gps_onibus'), ('catracas'), ('bikes_iot')) AS feeds(source) LEFT JOIN feed_verdicts USING (source)
GROUP BY source
