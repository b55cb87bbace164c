WITH base AS (SELECT product_id, time AS time_earliest, price::DOUBLE AS price_earliest
               FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY trade_id) AS rn FROM ticks) WHERE rn = 1)
SELECT t.product_id, t.trade_id, t.time, t.price::DOUBLE AS price, b.time_earliest, b.price_earliest
FROM ticks t JOIN base b USING (product_id)
