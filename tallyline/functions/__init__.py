"""Column expressions used by the reconciliation jobs."""
