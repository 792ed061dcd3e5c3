"""Tables that are updated incrementally as nominations, reports and log lines arrive.

Nominations can arrive years late and must still be counted, so no watermark could safely evict
state. The streaming queries are therefore stateless: each micro-batch is reduced by the batch
operators and merged into a stored table, which records the batch number in the same commit. Batches
that Spark replays after a restart are skipped, so every row is counted exactly once.
"""
