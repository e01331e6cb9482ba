SELECT seller_id, (row_number() OVER seller)::INTEGER AS version, zip_code_prefix, city, state,
       exported_on AS valid_from, lead(exported_on) OVER seller AS valid_to
FROM (
    FROM (
        SELECT DISTINCT ON (seller_id, exported_on)
               seller_id, exported_on, lpad(seller_zip_code_prefix, 5, '0') AS zip_code_prefix,
               lower(trim(seller_city, ' ')) AS city, upper(trim(seller_state, ' ')) AS state
        FROM raw_seller_exports
        ORDER BY zip_code_prefix, city, state
    )
    QUALIFY [zip_code_prefix, city, state]
        IS DISTINCT FROM lag([zip_code_prefix, city, state]) OVER (PARTITION BY seller_id ORDER BY exported_on)
)
WINDOW seller AS (PARTITION BY seller_id ORDER BY exported_on)
