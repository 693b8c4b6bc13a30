"""Reference SQL (DuckDB) for the CSV round trip: the exported table itself."""

RESULT_CSV_EXPORT = "SELECT * FROM products"
