SELECT product_id, trade_id, time, price::DOUBLE AS price
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY trade_id) AS rn FROM ticks)
WHERE rn = 1
