SELECT
    order_month,
    coalesce(regexp_extract_all(price, '[$€₱¥£]')[1], 'UNKNOWN') AS currency,
    count(DISTINCT order_id) AS orders,
    count(*) AS lines,
    coalesce(sum(as_price(price) * as_quantity(quantity)), 0)::DOUBLE AS gross
FROM (SELECT DISTINCT order_id, line_no, price, quantity FROM line_item_data_prices)
JOIN ledger_orders USING (order_id)
WHERE order_month IS NOT NULL
GROUP BY 1, 2
