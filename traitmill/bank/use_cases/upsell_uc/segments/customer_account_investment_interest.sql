-- Well-funded accounts whose owner read about investments in the last 30 days.
SELECT customer_id, account_id
FROM {features_account_latest}
WHERE incoming_transactions_sum_amount_in_last_90d >= 150000
  AND customer_id IN (
    SELECT customer_id FROM {features_customer_latest} WHERE investice_web_visits_count_in_last_30d > 0
  )
