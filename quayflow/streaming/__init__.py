"""Structured Streaming jobs that incrementally update tables as input files arrive.

The jobs use no watermarks, because late data must never be dropped. Results are independent of
arrival order, micro-batch boundaries and restarts.

Spark's state store holds the running aggregates per shipment and the silver rows that merges look
up, so a micro-batch touches only the shipments it contains. Jobs that must retain every row use
persisted tables as their state.
"""
