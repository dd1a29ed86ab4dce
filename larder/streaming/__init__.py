"""Structured Streaming forms of the jobs.

File streams feed ``foreachBatch`` handlers that run the batch jobs one landed
file at a time, in landing order, with run keys per file, so a restart from
the checkpoint neither skips nor repeats a file. Ledger reports keep their
running totals in Spark's state store (a streaming aggregation with no
watermark, since late rows must still count).
"""
