WITH lines AS (
    SELECT
        product_type, max(order_month) AS last_month, max(month_no) - avg(month_no) AS last_place, avg(gross) AS mean,
        if(count(*) > 1, regr_slope(gross, month_no), 0) AS slope, unnest(range(1, 7)) AS ahead
    FROM monthly_type_gross
    GROUP BY product_type
)
SELECT product_type, (last_month + to_months(ahead))::DATE AS forecast_month, slope,
       mean + slope * (last_place + ahead) AS forecast
FROM lines
