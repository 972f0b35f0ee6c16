"""Reusable DataFrame -> DataFrame steps of the reconciliation jobs."""
