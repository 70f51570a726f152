"""Structured Streaming twins of the batch operators.

Each stream gives, once its input is drained, the same rows as its batch
twin, whatever the micro-batch split, and resumes from its checkpoint after
a stop.  Sinks are Spark's file sinks (exactly-once through their commit
log) or ``foreachBatch`` merges keyed by the batch id.
"""
