FROM staging_constraints
UNION ALL FROM star_constraints
UNION ALL FROM mart_constraints
UNION ALL SELECT table_name, '*', check_name, failures, status FROM business_assertions
