SELECT product_id, category, * EXCLUDE (product_id, category, product_length_cm, product_height_cm, product_width_cm)
FROM stg_products
