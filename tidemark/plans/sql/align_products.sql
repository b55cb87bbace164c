WITH s AS (SELECT product_id, time, avg(price::DOUBLE) AS price FROM ticks WHERE time IS NOT NULL
            GROUP BY 1, 2 HAVING avg(price::DOUBLE) IS NOT NULL), p AS (SELECT DISTINCT product_id FROM s),
l AS (SELECT a.time, p.product_id FROM s a CROSS JOIN p WHERE a.product_id = (SELECT min(product_id) FROM s)),
b AS (SELECT l.time, l.product_id, r.time AS tb, r.price AS pb FROM l ASOF LEFT JOIN s r
      ON l.product_id = r.product_id AND l.time >= r.time),
f AS (SELECT l.time, l.product_id, r.time AS tf, r.price AS pf FROM l ASOF LEFT JOIN s r
      ON l.product_id = r.product_id AND l.time <= r.time),
al AS (SELECT b.time, b.product_id,
              CASE WHEN tf IS NULL OR (tb IS NOT NULL AND b.time - tb <= tf - b.time) THEN pb ELSE pf END AS price
       FROM b JOIN f USING (time, product_id))
SELECT time, product_id, price FROM al
