SELECT product_id, product_category_name AS category_pt,
       coalesce(product_category_name_english, product_category_name, 'unknown') AS category,
       product_name_lenght::INTEGER AS product_name_length,
       product_description_lenght::INTEGER AS product_description_length,
       product_photos_qty::INTEGER AS product_photos_qty,
       product_weight_g::DOUBLE AS product_weight_g, product_length_cm::DOUBLE AS product_length_cm,
       product_height_cm::DOUBLE AS product_height_cm, product_width_cm::DOUBLE AS product_width_cm,
       product_length_cm::DOUBLE * product_height_cm::DOUBLE * product_width_cm::DOUBLE AS product_volume_cm3
FROM raw_products
LEFT JOIN raw_category_translation USING (product_category_name)
