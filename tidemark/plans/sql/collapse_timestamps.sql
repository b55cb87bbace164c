SELECT product_id, time, avg(price::DOUBLE) AS price FROM ticks WHERE time IS NOT NULL GROUP BY 1, 2
