"""Named jobs that run against a directory of recorded tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data also
accept an ``output`` directory, which defaults to a new path in the shared directory. Each
output directory belongs to a single run over a single input. Reruns with the same directory
are idempotent: they finish incomplete steps and skip completed ones.

A ``*_SQL`` constant next to a job is its DuckDB reference query, written for clarity rather
than scalability. The tests compare each job's result against its reference query.
"""
