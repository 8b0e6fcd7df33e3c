"""Structured Streaming jobs that incrementally update the `Books` tables as deliveries arrive.

Late data is never dropped, and rows are deduplicated by key in import order rather than arrival
order. The final table state is therefore independent of batch sizes, arrival order and restarts.
"""
