-- uses: silver_gps
SELECT printf('BUS-%04d', i) AS vehicle_id, 'onibus' AS tipo, [60, 80, 100][(i - 1) % 3 + 1]::bigint AS capacidade,
       printf('L%03d', (i - 1) % 120 + 1) AS linha_principal, count(seq) AS readings
FROM range(1, 851) AS numbers(i) LEFT JOIN silver_gps ON silver_gps.vehicle_id = printf('BUS-%04d', i)
GROUP BY i
