SELECT
    product_type,
    row_number() OVER (PARTITION BY product_type ORDER BY sum(units) DESC, product_id)::INTEGER AS "position",
    product_id,
    sum(units)::DOUBLE AS units,
    sum(amount)::DOUBLE AS gross
FROM ledger_lines
WHERE product_id IS NOT NULL
GROUP BY product_type, product_id
QUALIFY "position" <= 10
