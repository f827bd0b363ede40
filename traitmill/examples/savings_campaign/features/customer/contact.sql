/*
table = "contact_features"
category = "personal"
rules = ["missing_percent(customer_email) < 10%"]

[features.customer_email]
description = "Where offers are sent"
tags = ["email", "sensitive"]
*/
SELECT customer_id, max(customer_email) AS customer_email FROM {bank_customers} GROUP BY customer_id
