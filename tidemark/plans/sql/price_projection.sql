SELECT product_id, time, price::DOUBLE AS price FROM ticks
