"""Readers and writers for tables, sign-up files, worksheets and the persisted ledger."""
