SELECT * FROM ledger_orders WHERE order_date IS NOT NULL AND user_id IS NOT NULL
