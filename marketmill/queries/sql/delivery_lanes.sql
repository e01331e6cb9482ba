-- The distance comes from the chord between the two points on the unit sphere.
SELECT origin.state AS seller_state, home.state AS customer_state, count(*) AS shipments,
       avg(2 * 6371 * asin(sqrt(
           (cos(radians(origin.lat)) * cos(radians(origin.lng)) - cos(radians(home.lat)) * cos(radians(home.lng))) ^ 2
           + (cos(radians(origin.lat)) * sin(radians(origin.lng)) - cos(radians(home.lat)) * sin(radians(home.lng))) ^ 2
           + (sin(radians(origin.lat)) - sin(radians(home.lat))) ^ 2
       ) / 2)) AS avg_distance_km,
       avg(carrier_transit_days) AS avg_carrier_transit_days, avg(is_late::INTEGER) AS late_rate
FROM (SELECT DISTINCT order_id, seller_id FROM fact_order_items)
JOIN arrived_orders USING (order_id)
JOIN dim_sellers AS origin USING (seller_id)
JOIN dim_customers AS home USING (customer_id)
GROUP BY ALL
