"""creditshare: usage-based chargeback on Spark.

Works out what each statement run on shared, metered compute cost.  From the
query history, hourly warehouse metering, a daily rate sheet and contract
balances it builds gap-free daily prices with overage pricing, cuts every run
into clock-hour slices, shares each warehouse-hour's metered credits among the
statements that ran in it, shares out the billable cloud-services credits, and
appends the priced history incrementally for many accounts at once.

Layout:

* ``creditshare.sources``    readers and schemas of the input tables
* ``creditshare.functions``  column expressions shared by the operators
* ``creditshare.operators``  DataFrame-to-DataFrame building blocks
* ``creditshare.plans``      runnable jobs, one per report or load
* ``creditshare.streaming``  Structured Streaming variants of the jobs
"""

__all__ = ["config"]
