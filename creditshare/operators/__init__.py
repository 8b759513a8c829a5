"""DataFrame-to-DataFrame building blocks of the cost model and its reports.

* ``history``     deduplication, execution start, the load window
* ``metering``    horizon, daily billable credits, metering gaps
* ``balances``    daily overage state and overage periods
* ``rates``       date ranges, the filled rate grid, daily and current rates
* ``hours``       clock-hour slices and warehouse-hour shares
* ``allocation``  priced slices, compute and cloud-services costs
* ``enrich``      the 87-column priced history and unit conversions
* ``reports``     chargeback rollups of the priced history
* ``occupancy``   peak concurrency of warehouses and other suspension times
* ``trends``      balance forecasts and slowdowns after releases
* ``approx``      sketch-based percentiles and distinct counts
* ``quality``     validation and quarantine of raw rows
* ``loads``       account resolution and the incremental load with its audit
"""
