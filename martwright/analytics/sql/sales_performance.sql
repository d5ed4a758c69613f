SELECT
    product_type,
    count(DISTINCT order_id) AS orders,
    sum(units)::DOUBLE AS units,
    sum(amount)::DOUBLE AS gross,
    gross / nullif(sum(sum(amount)) OVER (), 0)::DOUBLE AS gross_share,
    rank() OVER (ORDER BY sum(amount) DESC) AS gross_rank
FROM ledger_lines
WHERE order_id IN (SELECT order_id FROM order_data)
GROUP BY product_type
