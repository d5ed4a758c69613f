WITH products AS (
    SELECT
        product_id, sum(amount) AS own, sum(sum(amount)) OVER () AS total,
        row_number() OVER best_first AS place, sum(sum(amount)) OVER best_first AS reached
    FROM ledger_lines
    WHERE product_id IS NOT NULL
    GROUP BY product_id
    HAVING sum(amount) > 0
    WINDOW best_first AS (ORDER BY sum(amount) DESC, product_id)
)
SELECT
    product_id, own::DOUBLE AS gross, place AS "position", reached::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN (reached - own) * 100 < total * 80 THEN 'A'
        WHEN (reached - own) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM products
