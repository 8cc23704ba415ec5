"""Taking in exports load by load, with the KPI record after each."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators import loads as ops
from turnout.sources.tables import read_signups, read_ticket_orders
from turnout.streaming.sinks import new_run_dir

STORED = ("kind string, email string, event_key string, event_name string, event_date timestamp_ntz, event_type string, "
          "tickets bigint, lines bigint, attempt string, load_month date")


def take_in(signups: DataFrame, ticket_orders: DataFrame, store: str) -> None:
    """Add what the loads in these raw rows say to the facts in `store`.

    Each run writes to a folder of its own, and the latest one of each load
    counts. So a load may be taken in twice, or again once it is corrected.
    """
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    ops.load_facts(signups, ticket_orders).write.partitionBy("load_month").parquet(os.path.join(store, f"attempt={attempt}"))


def stored_facts(spark: SparkSession, store: str) -> DataFrame:
    """The facts of all loads taken in."""
    facts = spark.read.schema(STORED).parquet(store)
    return facts.join(facts.groupBy("load_month").agg(F.max("attempt").alias("attempt")), ["load_month", "attempt"], "left_semi")


def take_in_new(spark: SparkSession, data_dir: str, store: str) -> None:
    """Take in the loads after the last one in `store`; earlier raw rows aren't read again."""
    last = stored_facts(spark, store).agg(F.max("load_month")).first()[0]
    new = F.col("loaded_at") >= F.add_months(F.lit(last), 1).cast("timestamp_ntz")
    take_in(read_signups(spark, data_dir).where(new), read_ticket_orders(spark, data_dir).where(new), store)


def incremental_refresh(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The executive KPI record as it stood after each monthly load.

    `store` holds the facts of earlier runs, to which only new loads are added.
    Without one, all loads go to a fresh folder under the shared checkpoint folder.
    """
    if store is None:
        store = new_run_dir(spark, "loads")
        take_in(read_signups(spark, data_dir), read_ticket_orders(spark, data_dir), store)
    else:
        take_in_new(spark, data_dir, store)
    return ops.kpis_by_load(stored_facts(spark, store))
