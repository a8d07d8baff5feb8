"""Analytical queries over the fact table, raw reports and ledger."""
