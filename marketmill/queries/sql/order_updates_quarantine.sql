SELECT update_id, order_id, verdict, copies FROM judged_updates
