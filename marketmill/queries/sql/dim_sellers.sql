SELECT stg_sellers.*, lat, lng
FROM stg_sellers
LEFT JOIN stg_geolocation USING (zip_code_prefix)
