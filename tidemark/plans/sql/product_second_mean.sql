WITH base AS (SELECT product_id, time AS time_earliest, price::DOUBLE AS price_earliest
               FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY trade_id) AS rn FROM ticks) WHERE rn = 1), norm AS (SELECT t.product_id, t.trade_id, t.time, t.price::DOUBLE AS price, b.time_earliest, b.price_earliest,
                 t.price::DOUBLE / NULLIF(b.price_earliest, 0) AS price_norm
               FROM ticks t JOIN base b USING (product_id))
SELECT product_id, make_timestamp(((epoch_us(time) // 1000000) + CASE WHEN epoch_us(time) % 1000000 > 500000 OR (epoch_us(time) % 1000000 = 500000 AND (epoch_us(time) // 1000000) % 2 = 1) THEN 1 ELSE 0 END) * 1000000) AS time_s, avg(price) AS price, any_value(price_earliest) AS price_earliest,
       avg(price_norm) AS price_norm
FROM norm WHERE time IS NOT NULL GROUP BY 1, 2
