"""Reusable DataFrame transformations that are independent of the ledger domain."""
