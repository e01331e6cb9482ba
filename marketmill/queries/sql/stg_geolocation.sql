SELECT zip_code_prefix, avg(lat) AS lat, avg(lng) AS lng, min(state) AS state, count(*) AS sample_count
FROM points_in_country
GROUP BY ALL
