/*
table = "campaign_features"
category = "transactions"

[features.run_target]
description = "The target that the row was computed for"

[features.online_amount]
description = "Online card payments in last 30d, as far as they were loaded when the run was due"
fillna_with = 0
*/
WITH spent AS (
    SELECT customer_id, snapshot_ts, round(sum(amount_czk), 2) AS online_amount
    FROM {card_transactions} JOIN {spine} USING (customer_id)
    WHERE is_online AND loaded_at <= :timestamp AND is_time_window(snapshot_ts, process_date, '30 days')
    GROUP BY customer_id, snapshot_ts
)
SELECT customer_id, snapshot_ts, :target AS run_target, online_amount
FROM {spine} LEFT JOIN spent USING (customer_id, snapshot_ts)
