-- The period of the day of each hour.
SELECT range AS hour_of_day,
       CASE WHEN range < 6 OR range > 20 THEN 'noturno'
            WHEN range < 10 THEN 'pico_manha'
            WHEN range < 17 THEN 'fora_pico'
            ELSE 'pico_tarde' END AS periodo
FROM range(24)
