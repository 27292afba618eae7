"""Column expressions shared by every job; all are native Spark expressions."""
