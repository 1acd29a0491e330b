WITH parsed AS (
  SELECT order_date AS order_date_text,
         CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END AS order_date
  FROM (SELECT DISTINCT order_date FROM order_feed WHERE order_date IS NOT NULL) t
)
SELECT order_date_text, order_date, CAST(year(order_date) AS INTEGER) AS year FROM parsed
