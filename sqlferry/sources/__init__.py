"""Data sources that support table reads and SQL queries: relational databases, the warehouse and file directories."""
