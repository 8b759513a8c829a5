"""The cost model of one load: every intermediate of the pricing as a DataFrame.

One ``CostModel`` prices all accounts at once, keyed by ``account_locator``
throughout.  Attributes are built on first use, so a job that needs only the
daily rates never touches the history, and Catalyst prunes every scan to the
columns the job reads.  Intermediates that several branches read (the daily
rates, the narrow batch) are computed and stored when they are first used.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditshare import config
from creditshare.operators import allocation, enrich, history, hours, metering, rates
from creditshare.operators.balances import daily_balance_state
from creditshare.plans.session import broadcast_if_small, materialize
from creditshare.sources import STORED_ROW, Tables


@dataclass
class CostModel:
    """Pricing of the statements of one load batch.

    ``lower_bounds`` (``account_locator``, ``lower_bound``) holds per-account
    watermarks; without it every account starts at the epoch.  ``accounts``
    restricts the load to those account codes (exact match).  ``history_rows``
    replaces the stored query history (for example by the statements a stream
    has delivered so far).  ``carry`` names further history columns that the batch,
    its slices and the costs keep, for reports that need a few short ones and so
    don't have to join the wide history again.  With ``STORED_ROW`` among them, the
    costs say which stored row of a statement they were worked out from.  ``rates``
    gives daily rates that another model of the same day has stored.
    """

    tables: Tables
    as_of: dt.date = config.DEFAULT_AS_OF
    lower_bounds: DataFrame | None = None
    lowest_bound: dt.datetime | None = None
    accounts: list[str] | None = None
    allowance: float = config.CLOUD_SERVICES_ALLOWANCE
    lookback_days: int = config.HOUR_LOOKBACK_DAYS
    history_rows: DataFrame | None = None
    carry: tuple[str, ...] = ()
    rates: Callable[[], DataFrame] | None = None

    def _accounts(self, df: DataFrame) -> DataFrame:
        if self.accounts is None:
            return df
        return df.where(F.col("account_locator").isin(list(self.accounts)))

    # Inputs -------------------------------------------------------------

    @cached_property
    def history(self) -> DataFrame:
        if self.history_rows is not None:
            return self._accounts(self.history_rows)
        return self._accounts(self.tables.stored_history if STORED_ROW in self.carry else self.tables.query_history)

    @cached_property
    def metering(self) -> DataFrame:
        return self._accounts(self.tables.warehouse_metering)

    @cached_property
    def metering_clean(self) -> DataFrame:
        """Metered hours once, narrowed to one column set so every branch shares one shuffle."""
        return metering.dedupe_metering(self.metering.select(*metering.CLEAN_COLUMNS))

    @cached_property
    def rate_sheet(self) -> DataFrame:
        return self._accounts(self.tables.rate_sheet_daily)

    @cached_property
    def balances(self) -> DataFrame:
        return self.tables.remaining_balance_daily

    # Dimensions ---------------------------------------------------------

    @cached_property
    def horizon(self) -> DataFrame:
        return metering.metering_horizon(self.metering)

    @cached_property
    def daily_credits(self) -> DataFrame:
        return metering.daily_billable_credits(self.metering_clean, self.allowance)

    @cached_property
    def balance_state(self) -> DataFrame:
        return daily_balance_state(self.balances)

    @cached_property
    def rate_ranges(self) -> DataFrame:
        return rates.rate_date_ranges(self.rate_sheet, self.balances, self.as_of)

    @cached_property
    def rate_grid(self) -> DataFrame:
        return rates.filled_rate_grid(self.rate_sheet, self.balances, self.as_of)

    @cached_property
    def daily_rates(self) -> DataFrame:
        """Daily prices, stored once: the compute, cloud and current-cloud lookups all read them."""
        return self.rates() if self.rates else materialize(rates.pick_daily_rates(self.rate_grid))

    @cached_property
    def current_rates(self) -> DataFrame:
        return rates.current_rates(self.daily_rates)

    # The batch ----------------------------------------------------------

    @cached_property
    def _window_bounds(self) -> tuple[DataFrame, DataFrame | None]:
        bounds = None if self.lower_bounds is None else broadcast_if_small(self.lower_bounds)
        return broadcast_if_small(self.horizon), bounds

    def _in_window(self, rows: DataFrame) -> DataFrame:
        horizon, bounds = self._window_bounds
        return history.filter_load_window(rows, horizon, self.as_of, bounds, self.lowest_bound)

    @cached_property
    def window_rows(self) -> DataFrame:
        """History rows in the load window, with all copies of a statement."""
        return self._in_window(self.history)

    @cached_property
    def full_rows(self) -> DataFrame:
        """The window's rows with all columns, also where the batch comes from a store of narrow ones."""
        return self._in_window(self._accounts(self.tables.full_history))

    @cached_property
    def batch_rows(self) -> DataFrame:
        """Wide history rows of the batch, each statement once."""
        return history.dedupe_queries(self.window_rows)

    def _narrow(self, rows: DataFrame) -> DataFrame:
        carried = [c for c in self.carry if c not in history.COST_COLUMNS]
        return history.with_execution_start(rows.select(*history.COST_COLUMNS, *carried))

    @cached_property
    def batch(self) -> DataFrame:
        """Narrow batch rows with execution start and warehouse flag."""
        return self._narrow(self.batch_rows)

    @cached_property
    def stored_batch(self) -> DataFrame:
        """What pricing reads of the batch, stored once for plans that read it several times.

        Rows are narrowed before their copies are dropped.  Unless ``carry`` adds text, all
        that is left besides the key has a fixed width, so copies are found by hashing, not sorting.
        """
        columns = dict.fromkeys([*history.PRICED_COLUMNS, *self.carry])
        return materialize(history.dedupe_queries(self._narrow(self.window_rows).select(*columns)))

    # Compute ------------------------------------------------------------

    def _slices(self, batch: DataFrame) -> DataFrame:
        carried = [c for c in self.carry if c not in hours.SLICE_COLUMNS]
        return hours.split_into_hours(
            batch, self.as_of, self.lookback_days,
            carry=list(dict.fromkeys(["start_time", "credits_used_cloud_services", *carried])),
        )

    @cached_property
    def slices(self) -> DataFrame:
        """Hour slices for plans that read them once."""
        return self._slices(self.batch)

    @cached_property
    def stored_slices(self) -> DataFrame:
        """Hour slices cut from the stored batch, for plans that need both slices and hour totals."""
        return self._slices(self.stored_batch)

    @cached_property
    def shares(self) -> DataFrame:
        return hours.hour_shares(self.stored_slices)

    @cached_property
    def metered(self) -> DataFrame:
        totals = hours.hour_totals(self.stored_slices)
        return allocation.metered_hour_slices(self.stored_slices, totals, self.metering_clean)

    @cached_property
    def priced(self) -> DataFrame:
        return allocation.priced_hour_slices(self.metered, self.daily_rates)

    @cached_property
    def compute_credits(self) -> DataFrame:
        return allocation.compute_credits_per_query(self.metered, self.carry)

    @cached_property
    def compute_costs(self) -> DataFrame:
        return allocation.compute_cost_per_query(self.compute_credits, self.daily_rates)

    @cached_property
    def zero_compute(self) -> DataFrame:
        return allocation.zero_compute_queries(self.batch)

    # Cloud services and totals -------------------------------------------

    @cached_property
    def cloud(self) -> DataFrame:
        zero = allocation.zero_compute_queries(self.stored_batch, self.carry)
        queries = allocation.all_queries(self.compute_credits, zero)
        return allocation.query_costs(queries, allocation.day_prices(self.daily_credits, self.daily_rates))

    @cached_property
    def costs(self) -> DataFrame:
        return allocation.with_totals(self.cloud).select(*dict.fromkeys([*allocation.COST_COLUMNS, *self.carry]))

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich.enrich_history(self.batch_rows, self.costs)

    @cached_property
    def unallocated(self) -> DataFrame:
        return allocation.unallocated_warehouse_credits(
            self.metering_clean, hours.hour_totals(self.slices), self.daily_rates, self.as_of
        )
