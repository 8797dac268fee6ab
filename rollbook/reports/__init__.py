"""Reports on the feed, intake, ledger, review and assessment.

Each report takes DataFrames as stored, including null strings. A companion function that takes
`(spark, data_dir)` runs it on the tables in that directory. Reports never modify the ledger.
"""
