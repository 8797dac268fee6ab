"""Streaming jobs that incrementally update a table as files arrive in a drop folder.

Each `start_*` function starts a job and returns its `StreamingQuery`. A job can be stopped at any
time and restarted from the same `progress` checkpoint folder. No job uses a watermark, so late data
is never dropped. A companion function taking `(spark, data_dir)` replays the stored tables through
the job.
"""
