"""Record linkage: identify records of the same patron where exact matching fails.

To avoid pairwise comparisons, each method reduces similarity to equality on a derived join key
and aggregates the ledger by that key before joining.
"""
