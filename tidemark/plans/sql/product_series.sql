SELECT time, price::DOUBLE AS price FROM ticks WHERE product_id = 'KAV-USD'
