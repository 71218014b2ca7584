SELECT order_id, customer_id, customer_name, country AS customer_country, product_name, quantity, price, order_status,
       created_at
FROM shop_orders LEFT JOIN shop_customers USING (customer_id)
