"""larder: warehouse inventory pipelines on Spark.

Validates catalogue and movement feeds against versioned contracts, keeps the
stored catalogue, movement ledger and dead letters current, replays parked
movements once their product arrives, and reports stock, in batch or as
Structured Streaming jobs. Everything is expressed with DataFrame operations so
Catalyst plans the work.
"""

__version__ = "0.1.0"
