SELECT row_number() OVER (ORDER BY ORDER_ID, sold) AS ORDER_REFERENCE_NUMBER, *
FROM (
    SELECT
        USER_REFERENCE_NUMBER, coalesce(PRODUCT_REFERENCE_NUMBER, -1) AS PRODUCT_REFERENCE_NUMBER,
        keyed_orders.* EXCLUDE (USER_REFERENCE_NUMBER, DELAY_IN_DAYS, ORDER_W_PROMO, order_file),
        coalesce(price, 0) AS ORDER_PRICE, coalesce(quantity, 0) AS ORDER_QUANTITY, DELAY_IN_DAYS, ORDER_W_PROMO
    FROM keyed_orders
    LEFT JOIN clean_line_prices USING (ORDER_ID)
    LEFT JOIN clean_line_products USING (ORDER_ID)
    LEFT JOIN dim_product USING (product_id)
) AS sold
