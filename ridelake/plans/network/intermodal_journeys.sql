-- uses: boardings
WITH linked AS (
    SELECT *, row_number() OVER card AS place, lag(modal) OVER card AS modal_before,
           coalesce(boarded_at <= lag(boarded_at) OVER card + INTERVAL 60 MINUTES, false) AS continues
    FROM boardings
    WHERE card_hash IS NOT NULL
    WINDOW card AS (PARTITION BY card_hash ORDER BY boarded_at, modal)
), numbered AS (
    SELECT *, sum((NOT continues)::int) OVER (PARTITION BY card_hash ORDER BY place) AS journey FROM linked
)
SELECT card_hash, min(boarded_at) AS start_ts, max(boarded_at) AS last_boarding_ts,
       arg_min(modal, place) AS first_modal, arg_max(modal, place) AS last_modal, count(*) AS boardings,
       count(*) FILTER (continues AND modal != modal_before) AS mode_changes
FROM numbered
GROUP BY card_hash, journey
HAVING count(DISTINCT modal) > 1
