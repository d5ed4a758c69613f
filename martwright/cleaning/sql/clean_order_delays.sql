SELECT * EXCLUDE (unnamed_0) FROM (SELECT DISTINCT * FROM order_delays)
