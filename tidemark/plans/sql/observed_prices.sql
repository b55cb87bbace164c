SELECT time, avg(price::DOUBLE) AS price FROM ticks
WHERE product_id = 'KAV-USD' AND time IS NOT NULL GROUP BY 1 HAVING avg(price::DOUBLE) IS NOT NULL
