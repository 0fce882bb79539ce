"""Readers for the stored tables, the CSV-upload parser and the versioned ledger store."""
