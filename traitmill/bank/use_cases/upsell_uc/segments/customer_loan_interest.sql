-- Customers who read about loans in the last 30 days.
SELECT customer_id FROM {features_customer_latest} WHERE pujcky_web_visits_count_in_last_30d > 0
