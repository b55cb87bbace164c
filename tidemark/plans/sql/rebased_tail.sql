WITH base AS (SELECT product_id, time AS time_earliest, price::DOUBLE AS price_earliest
               FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY trade_id) AS rn FROM ticks) WHERE rn = 1), norm AS (SELECT t.product_id, t.trade_id, t.time, t.price::DOUBLE AS price, b.time_earliest, b.price_earliest,
                 t.price::DOUBLE / NULLIF(b.price_earliest, 0) AS price_norm
               FROM ticks t JOIN base b USING (product_id))
SELECT * FROM (SELECT * FROM norm WHERE time IS NOT NULL ORDER BY time DESC, product_id DESC, trade_id DESC LIMIT 5)
ORDER BY time, product_id, trade_id
