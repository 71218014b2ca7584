WITH figures AS (
    SELECT order_status, count(*) AS status_order_count, sum(quantity)::BIGINT AS status_total_quantity
    FROM shop_orders
    GROUP BY order_status, time_bucket(INTERVAL 1 MINUTE, row_time)
)
SELECT order_id, customer_id, customer_name, country AS customer_country, product_name, quantity, price, order_status,
       status_order_count, status_total_quantity, TIMESTAMPTZ '2025-03-10 00:00:00+00' AS computed_at
FROM shop_orders LEFT JOIN shop_customers USING (customer_id) LEFT JOIN figures USING (order_status)
