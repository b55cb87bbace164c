SELECT * FROM (SELECT type, sequence, product_id, price::DOUBLE AS price, open_24h::DOUBLE AS open_24h,
       volume_24h::DOUBLE AS volume_24h, low_24h::DOUBLE AS low_24h, high_24h::DOUBLE AS high_24h,
       volume_30d::DOUBLE AS volume_30d, best_bid::DOUBLE AS best_bid, best_ask::DOUBLE AS best_ask,
       side, time, trade_id, last_size::DOUBLE AS last_size FROM ticks) ORDER BY product_id, trade_id LIMIT 5
