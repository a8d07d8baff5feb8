"""Readers and writers for the inbox, staged tables, warehouse, ledger and review copies."""
