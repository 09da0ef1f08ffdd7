"""Sources: landed tables, transport records, schema inference and replay feeds."""
