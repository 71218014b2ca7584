SELECT customer_name, country AS customer_country, count(*) AS total_orders, sum(quantity)::BIGINT AS total_quantity,
       sum(price)::DECIMAL(20, 2) AS total_revenue, avg(price) AS avg_order_value, max(created_at) AS last_order_at
FROM shop_orders JOIN shop_customers USING (customer_id)
GROUP BY ALL
