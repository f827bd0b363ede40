-- Customers who spent at least 5,000 CZK online in the last 30 days.
SELECT customer_id FROM {features_customer_latest} WHERE online_amount >= 5000
