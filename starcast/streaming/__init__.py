"""Structured Streaming versions of the ingest, running-count and scoring jobs.

Every stream reads arriving Parquet files with the table's fixed schema,
keeps its progress (and any aggregation state) in a checkpoint folder, and
writes each micro-batch into its own ``batch_id=<n>`` folder of the output
table with overwrite semantics. A batch that is replayed after a failure
rewrites the same folder, so a stop and restart neither loses nor repeats
rows. ``trigger(availableNow=True)`` processes what has arrived and stops;
the same code runs continuously with a processing-time trigger.
"""
