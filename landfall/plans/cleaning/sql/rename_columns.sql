SELECT * RENAME (ident AS identifier, type AS ship_type, iso_country AS country,
                 iso_region AS state)
FROM raw_airport
