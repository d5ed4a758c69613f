"""The star schema: five dimensions, the order fact table and their key constraints."""
