SELECT stg_customers.*, lat, lng
FROM stg_customers
LEFT JOIN stg_geolocation USING (zip_code_prefix)
