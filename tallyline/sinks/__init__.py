"""Outputs: published CSV reports and their run manifests."""
