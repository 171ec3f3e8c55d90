"""Continuous versions of the news, ranking and stock-name jobs (Structured Streaming).

Each stream reads landed payload files as they arrive and processes every
micro-batch with ``foreachBatch``.  State that must outlive a restart
(stories already seen per day, the greatest fetch time so far, days whose
summary was emitted, the stock-name table) is kept as written tables in a
shared folder; every batch writes into its own ``batch_id=N`` folder, so
a batch replayed after a failure replaces its own earlier output and
never doubles it.  Spark's checkpoint records which batches committed.
"""
