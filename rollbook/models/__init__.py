"""Models trained on the ledger to prioritize records for review."""
