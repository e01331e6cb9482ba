SELECT table_name, row_count, bool_and(results.success) AS success, count(*)::INTEGER AS n_expectations,
       coalesce(string_agg(expectation, ',' ORDER BY expectation) FILTER (NOT results.success), '') AS failed,
       bool_and(bool_and(results.success)) OVER () AS overall_success
FROM (FROM fact_expectations UNION ALL FROM dimension_mart_expectations) AS results
JOIN warehouse_build ON model = table_name
GROUP BY table_name, row_count
