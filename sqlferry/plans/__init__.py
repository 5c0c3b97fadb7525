"""Batch jobs that combine reads, operators and writes. Each job supports any source and table type."""
