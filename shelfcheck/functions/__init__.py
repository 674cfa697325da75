"""Column expressions shared by the audit jobs (built-in Spark functions only)."""
