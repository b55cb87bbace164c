SELECT product_id, trade_id, time, price::DOUBLE AS price FROM ticks
ORDER BY time NULLS LAST, product_id, trade_id
