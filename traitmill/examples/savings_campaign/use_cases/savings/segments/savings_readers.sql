-- Customers who read about saving in the last 30 days.
SELECT customer_id FROM {features_customer_latest} WHERE savings_visits > 0
