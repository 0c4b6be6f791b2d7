-- uses: trips_daily, revenue_daily, trip_otp_daily, bike_trips, vehicle_hourly_position
SELECT 'fct_viagens_diarias' AS model, trip_date AS data, passageiros::double AS measure FROM trips_daily
UNION ALL SELECT 'fct_receita_diaria', data, receita::double FROM revenue_daily
UNION ALL SELECT 'kpi_otp_diario', trip_date, total_viagens * otp_pct / 100 FROM trip_otp_daily
UNION ALL SELECT 'fct_trips_bikes', start_ts::date, duration_min FROM bike_trips
UNION ALL SELECT 'fct_posicoes_diarias', data, leituras FROM vehicle_hourly_position
