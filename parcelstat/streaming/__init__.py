"""Continuous versions of request scoring and the review statistics.

Every query reads a file source with an explicit schema, keeps its progress
(and any state) in a checkpoint folder, and writes to an exactly-once sink,
so stopping and restarting from the same checkpoint neither loses nor
repeats rows.  ``run_available`` processes everything available and stops.
"""
