WITH ch AS (SELECT request_id, product_ids, unnest(channels) AS c FROM subscriptions)
SELECT DISTINCT request_id, c.name AS channel, unnest(coalesce(c.product_ids, product_ids)) AS product_id FROM ch
