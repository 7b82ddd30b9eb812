-- uses: decoded_deliveries
SELECT * EXCLUDE (delivery) FROM decoded_deliveries WHERE delivery = 1
