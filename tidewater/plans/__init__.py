"""The jobs, composed from sources, functions, operators and sinks.

Each module holds one job and the bounded runs of it (restart, replay,
batch-by-batch) as functions of ``(spark, folder)`` that return the job's
result table as a DataFrame.
"""
