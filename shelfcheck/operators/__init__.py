"""DataFrame operators the audit jobs are built from."""
