"""The analytics jobs, each a DataFrame plan, plus table-level entry points.

Every ``*_job(spark, data_dir)`` function reads the landed tables it needs from
``data_dir`` and returns the job's result as a DataFrame; the DataFrame-level
functions beside them take already-loaded input, batch or streaming.
"""
