SELECT order_id, customer_id, product_name, quantity, price, order_status FROM shop_orders WHERE price > 50
