SELECT
    order_id, user_id, estimated_arrival, transaction_date,
    min(piece) OVER same_order AS first_piece,
    max(piece) OVER same_order AS last_piece,
    count(DISTINCT piece) OVER same_order AS pieces
FROM (SELECT *, piece_of(source_file) AS piece FROM order_data WHERE order_id IS NOT NULL)
WINDOW same_order AS (PARTITION BY order_id)
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY piece DESC, unnamed_0 DESC NULLS LAST, user_id DESC NULLS LAST,
             estimated_arrival DESC NULLS LAST, transaction_date DESC NULLS LAST
) = 1
