SELECT
    "role",
    coalesce(party, 'UNKNOWN') AS party_id,
    count(*) AS orders,
    count(*) FILTER (delay > 0) AS delayed_orders,
    delayed_orders / count(*) AS delayed_share,
    avg(delay) FILTER (delay > 0) AS mean_delay,
    max(delay) FILTER (delay > 0) AS max_delay,
    coalesce(sum(amount) FILTER (delay > 0), 0)::DOUBLE AS delayed_gross
FROM (SELECT unnest(['merchant', 'staff']) AS "role", unnest([merchant_id, staff_id]) AS party, delay, amount
      FROM ledger_orders)
GROUP BY 1, 2
