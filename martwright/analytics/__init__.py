"""Sales, finance, delivery and customer analyses."""
