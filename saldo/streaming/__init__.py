"""Structured Streaming versions of the payment-driven outputs.

Payment rows arrive as a stream (in the order they were keyed).  Running totals live
in Spark's state store and progress in the query checkpoint; sinks are updated in
``foreachBatch`` with writes that a replayed micro-batch repeats exactly, so a
restart from the checkpoint neither loses nor double-counts a payment.
"""
