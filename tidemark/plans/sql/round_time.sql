SELECT product_id, trade_id, time, make_timestamp(((epoch_us(time) // 1000000) + CASE WHEN epoch_us(time) % 1000000 > 500000 OR (epoch_us(time) % 1000000 = 500000 AND (epoch_us(time) // 1000000) % 2 = 1) THEN 1 ELSE 0 END) * 1000000) AS time_s FROM ticks
