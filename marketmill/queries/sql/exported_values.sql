-- Every field of the nine exports. In CSV an empty text is a null.
SELECT table_name, column_name, nullif(value, '') AS value
FROM (
    SELECT 'raw_customers' AS table_name, *
    FROM raw_customers UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'raw_sellers', * FROM raw_sellers UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'raw_geolocation', * FROM raw_geolocation UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'raw_orders', * FROM raw_orders UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'raw_order_items', * FROM raw_order_items UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'raw_order_payments', * FROM raw_order_payments UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'raw_order_reviews', * FROM raw_order_reviews UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'raw_products', * FROM raw_products UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'raw_category_translation', *
    FROM raw_category_translation UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
)
