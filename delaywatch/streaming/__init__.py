"""Structured Streaming versions of the reports.

The windowed aggregation runs as a stateful streaming operator with a 1 s
event-time watermark; each window is emitted once, in append mode, when the
watermark passes its end. Ranking and rendering of the closed windows reuse
the batch operators inside ``foreachBatch``, and each micro-batch writes its
own epoch folder in overwrite mode, so a retried epoch replaces its output
instead of duplicating it.
"""
