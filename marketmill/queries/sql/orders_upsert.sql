WITH actions AS (
    SELECT order_id,
           CASE WHEN fresh.update_id IS NULL THEN 'kept'
                WHEN stored.order_id IS NULL THEN 'inserted'
                WHEN order_id IN (
                    SELECT order_id
                    FROM (FROM stg_orders
                          INTERSECT SELECT * EXCLUDE (update_id, changed_at, versions) FROM current_order_versions)
                ) THEN 'unchanged'
                WHEN fresh.changed_at <= greatest(stored.purchased_at, stored.approved_at,
                                                  stored.delivered_to_carrier_at, stored.delivered_to_customer_at)
                    THEN 'stale'
                ELSE 'updated' END AS action
    FROM stg_orders AS stored
    FULL JOIN current_order_versions AS fresh USING (order_id)
)
SELECT * FROM stg_orders JOIN actions USING (order_id) WHERE action NOT IN ('inserted', 'updated')
UNION ALL
SELECT * EXCLUDE (update_id, changed_at, versions)
FROM current_order_versions JOIN actions USING (order_id) WHERE action IN ('inserted', 'updated')
