WITH s AS (SELECT product_id, time, avg(price::DOUBLE) AS price FROM ticks WHERE time IS NOT NULL
            GROUP BY 1, 2 HAVING avg(price::DOUBLE) IS NOT NULL),
l AS (SELECT time, price FROM s WHERE product_id = 'KAV-USD'),
r AS (SELECT time, price FROM s WHERE product_id = 'ORL-USD'),
b AS (SELECT l.time, l.price, r.time AS tb, r.price AS pb FROM l ASOF LEFT JOIN r ON l.time >= r.time),
f AS (SELECT l.time, r.time AS tf, r.price AS pf FROM l ASOF LEFT JOIN r ON l.time <= r.time),
m AS (SELECT b.time, b.price, tb, pb, tf, pf,
             (tf IS NULL OR (tb IS NOT NULL AND b.time - tb <= tf - b.time)) AS back FROM b JOIN f USING (time))
SELECT time, price, CASE WHEN back THEN tb ELSE tf END AS time_right, CASE WHEN back THEN pb ELSE pf END AS price_right
FROM m
