SELECT order_id, order_time, ledger_orders.staff_id, version_time, job_level
FROM ledger_orders
LEFT JOIN (
    SELECT staff_id, as_time(creation_date) AS version_time, coalesce(job_level, 'UNKNOWN') AS job_level FROM staff_data
) AS versions ON versions.staff_id = ledger_orders.staff_id AND version_time <= order_time
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY version_time DESC, job_level DESC) = 1
