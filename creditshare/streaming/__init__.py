"""Structured Streaming variants of the cost jobs.

* ``sources``  the input tables read as file streams
* ``sinks``    an idempotent, versioned upsert table fed by ``foreachBatch``
* ``restate``  micro-batch cost restatement of the statements sharing an hour
"""
