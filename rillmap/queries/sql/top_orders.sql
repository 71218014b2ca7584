SELECT row_number() OVER (
           ORDER BY price DESC, order_id, customer_name NULLS FIRST, country NULLS FIRST, product_name NULLS FIRST,
                    order_status NULLS FIRST, created_at NULLS FIRST
       )::INT AS rank_no,
       order_id, customer_name, country AS customer_country, product_name, price, order_status, created_at
FROM shop_orders JOIN shop_customers USING (customer_id)
WHERE price > 100
QUALIFY rank_no <= 20
