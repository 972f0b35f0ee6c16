"""Readers for the inputs of the reconciliation jobs."""
