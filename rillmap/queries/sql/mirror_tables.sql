SELECT 'orders_v2' AS table_name, count(*) AS row_count,
       'order_id,customer_id,product_name,quantity,price,order_status,created_at' AS column_names
FROM shop_orders
UNION ALL
SELECT 'customers_v2', count(*), 'customer_id,name,email,country,signup_date' FROM shop_customers
UNION ALL
SELECT 'order_stats', count(*), 'order_status,order_count,total_quantity,window_start,window_end'
FROM (SELECT DISTINCT order_status, time_bucket(INTERVAL 1 MINUTE, row_time) FROM shop_orders)
UNION ALL
SELECT 'enriched_orders', count(*),
       'order_id,customer_id,customer_name,customer_country,product_name,quantity,price,order_status,created_at'
FROM shop_orders LEFT JOIN shop_customers USING (customer_id)
