SELECT count(*) AS listed_products, count(*) FILTER (is_core) AS core_products FROM top_product_persistence
