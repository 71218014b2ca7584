SELECT order_status, time_bucket(INTERVAL 1 MINUTE, row_time) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, row_time) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS order_count, sum(quantity)::BIGINT AS total_quantity
FROM shop_orders
GROUP BY ALL
