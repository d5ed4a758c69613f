SELECT
    campaign_id,
    count(*) AS orders,
    count(*) FILTER (taken) AS availed_orders,
    sum(amount)::DOUBLE AS gross,
    sum(if(taken, rate * amount, 0)) AS discount_given,
    gross - discount_given AS net,
    net / count(*) AS average_order_value
FROM ledger_orders
GROUP BY campaign_id
