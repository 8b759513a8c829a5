"""All loads of a run priced in one plan, however many there are.

A load starts where the account's earlier loads ended.  Whether a statement has a
price on a load day doesn't depend on the other statements of its load, so every
load's bounds follow from one pass over the history, before anything is priced.
Then each statement goes to the one load that charges it.  Hours are shared out
among the statements of each load, and priced with the rates of its day.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditshare.functions import epoch_hour, hour_start_of, utc_date
from creditshare.operators import allocation, enrich, hours, rates
from creditshare.operators.rates import LOAD_DAY
from creditshare.plans.costing import CostModel
from creditshare.plans.session import broadcast_if_small, materialize
from creditshare.sources import STORED_ROW

END_DATE = "_end_date"


@dataclass
class JointLoads:
    """The loads in ``requested``: one row per account and load, in order of ``requested_at`` and ``load``.

    ``load`` names the column that identifies a load; ``load_day`` is its day.
    ``model`` is the cost model of the latest load day, with the accounts'
    watermarks before the first load, and carries the stored rows' numbers.
    """

    model: CostModel
    requested: DataFrame
    load: str

    @cached_property
    def _statements(self) -> DataFrame:
        return self.model.stored_batch.withColumn(END_DATE, utc_date("end_time"))

    @cached_property
    def _prices(self) -> DataFrame:
        """Prices per load day, account and day."""
        days = self.requested.select(LOAD_DAY).distinct()
        sheet = self.model.rate_sheet.join(F.broadcast(days), how="cross")
        daily = materialize(rates.pick_daily_rates(rates.filled_rate_grid(sheet, self.model.balances, self.model.as_of)))
        return materialize(allocation.day_prices(self.model.daily_credits, daily))

    def _first_hour_date(self):
        """The first day whose hours a load shares out."""
        return F.date_add(LOAD_DAY, 1 - self.lookback_days)

    @property
    def lookback_days(self) -> int:
        return self.model.lookback_days

    @cached_property
    def _slices_lookback(self) -> int:
        """Days that reach back from the latest load day to the first hour of the earliest one."""
        first = self.requested.agg(F.min(LOAD_DAY)).first()[0]
        return self.lookback_days + (self.model.as_of - first).days

    def _slices(self, statements: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
        return hours.split_into_hours(
            statements, self.model.as_of, self._slices_lookback, carry=["start_time", "credits_used_cloud_services", *carry]
        )

    def _newest_priced(self) -> DataFrame:
        """Per account and load day, the latest end of a statement that has a price on that day.

        Statements are first summed up by their days, so no statement meets the load days itself.
        """
        days = [utc_date("start_time").alias("date"), utc_date("end_time").alias(END_DATE)]
        ends = hours.with_hour_group(self._slices(self._statements)).groupBy(*hours.HOUR_GROUP, *days).agg(F.max("end_time").alias("_end"))
        metered = ends.join(allocation.metered_hours(self.model.metering_clean), hours.HOUR_GROUP, "left_semi")
        on_warehouse = metered.groupBy("account_locator", "date", END_DATE, utc_date("hour_start").alias("_hour_date")).agg(
            F.max("_end").alias("_end")
        )
        others = self._statements.where(~F.col("ran_on_warehouse")).groupBy("account_locator", *days).agg(F.max("end_time").alias("_end"))
        chargeable = F.col("_hour_date").isNull() | (F.col("has_compute_rate") & (F.col("_hour_date") >= self._first_hour_date()))
        return (
            on_warehouse.unionByName(others, allowMissingColumns=True)
            .join(self._prices, ["account_locator", "date"])
            .where((F.col(END_DATE) < F.col(LOAD_DAY)) & chargeable)
            .groupBy("account_locator", LOAD_DAY)
            .agg(F.max("_end").alias("_newest"))
        )

    @cached_property
    def bounds(self) -> DataFrame:
        """Each load of an account with the watermark it starts from and the one it leaves."""
        order = Window.partitionBy("account_locator").orderBy("requested_at", self.load)
        before = F.max("_newest").over(order.rowsBetween(Window.unboundedPreceding, -1))
        after = F.max("_newest").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        first = self.model.lower_bounds.withColumnRenamed("lower_bound", "_first")
        return materialize(
            self.requested.join(self._newest_priced(), ["account_locator", LOAD_DAY], "left")
            .join(first, "account_locator")
            .select(
                "account_locator", self.load, LOAD_DAY,
                F.greatest("_first", before).alias("lower_bound"), F.greatest("_first", after).alias("watermark_after"),
            )
        )

    @cached_property
    def _days(self) -> DataFrame:
        """The end dates from which each load takes statements, and how many statements ended then."""
        per_day = self._statements.groupBy("account_locator", END_DATE).agg(F.count(F.lit(1)).alias("_n"))
        inside = (F.col(END_DATE) >= utc_date("lower_bound")) & (F.col(END_DATE) < F.col(LOAD_DAY))
        return self.bounds.join(materialize(per_day), "account_locator").where(inside)

    def batch_sizes(self) -> DataFrame:
        """Per account and load, the statements that ended after its lower bound and before its day.

        Whole days are counted once; only the day of a bound is looked at more closely.
        """
        marks = self.bounds.select("account_locator", "lower_bound", utc_date("lower_bound").alias(END_DATE)).distinct()
        passed = (
            self._statements.join(marks, ["account_locator", END_DATE]).where(F.col("end_time") <= F.col("lower_bound"))
            .groupBy("account_locator", END_DATE, "lower_bound").agg(F.count(F.lit(1)).alias("_passed"))
        )
        return (
            self._days.join(passed, ["account_locator", END_DATE, "lower_bound"], "left")
            .groupBy("account_locator", self.load)
            .agg(F.sum(F.col("_n") - F.coalesce("_passed", F.lit(0))).alias("batch_rows"))
        )

    @cached_property
    def _loaded_from(self) -> DataFrame:
        """Statements with the loads whose hours they share: the one that may charge them, and earlier ones that can't."""
        days = self._days.where(F.col("watermark_after") > F.col("lower_bound")).drop("_n")
        execution_hour = hour_start_of(epoch_hour("execution_start_time"))
        return self._statements.join(broadcast_if_small(days), ["account_locator", END_DATE]).where(
            (F.col("end_time") > F.col("lower_bound"))
            & ((F.col("end_time") <= F.col("watermark_after")) | (execution_hour < F.col("watermark_after")))
        )

    @cached_property
    def costs(self) -> DataFrame:
        """What each load charges, per statement."""
        carry = (self.load, LOAD_DAY, STORED_ROW)
        charged = F.col("end_time") <= F.col("watermark_after")
        slices = self._slices(self._loaded_from, (*carry, "watermark_after")).where(utc_date("hour_start") >= self._first_hour_date())
        totals = hours.hour_totals(slices, by=[self.load])
        metered = allocation.metered_hour_slices(slices.where(charged), totals, self.model.metering_clean, by=[self.load])
        queries = allocation.all_queries(
            allocation.compute_credits_per_query(metered, carry), allocation.zero_compute_queries(self._loaded_from.where(charged), carry)
        )
        return allocation.with_totals(allocation.query_costs(queries, self._prices)).select(
            *allocation.COST_COLUMNS, self.load, STORED_ROW
        )

    def priced_history(self) -> DataFrame:
        """The priced history rows of all loads, each with its load."""
        return enrich.enrich_history(self.model.window_rows, self.costs, [self.load], [STORED_ROW])
