"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with a bigint `doc_id` and a string `text`. Those that
return documents preserve all other columns, regardless of name. Each module ends with a query that
applies its operator to the `documents` table in a data directory.

Nothing else in the library depends on this package.
"""
