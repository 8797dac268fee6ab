"""Batch jobs that read and write stored tables.

Each `run_*` function is a job entry point that takes its inputs and storage locations. A companion
function taking `(spark, data_dir)` runs the job on a scratch ledger initialized from the tables in
`data_dir`, and returns the output that the job wrote.
"""
