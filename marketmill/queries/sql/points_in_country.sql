SELECT lpad(geolocation_zip_code_prefix, 5, '0') AS zip_code_prefix,
       geolocation_lat::DOUBLE AS lat, geolocation_lng::DOUBLE AS lng,
       upper(trim(geolocation_state, ' ')) AS state
FROM raw_geolocation
WHERE lat BETWEEN -34 AND 6 AND lng BETWEEN -74 AND -34
