-- uses: delivered_arrivals
SELECT * EXCLUDE (delivery) FROM delivered_arrivals WHERE delivery = 1
