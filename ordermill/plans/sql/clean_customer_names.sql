SELECT customer_name AS raw_name, regexp_replace(customer_name, '[^''A-Za-z]+', '', 'g') AS clean_name
FROM (SELECT DISTINCT customer_name FROM customer_roster WHERE customer_name IS NOT NULL) t
