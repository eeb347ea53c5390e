"""Streaming jobs that maintain tables with one row per SIM card or activation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    explode,
    lit,
    sequence,
    struct,
)

from simtally.functions.dates import month_start
from simtally.operators.enrichment import (
    ACTIVATION_KEYS,
    in_segment,
    last_loaded,
    outside_segment,
)
from simtally.operators.frames import cached, union_all
from simtally.operators.joins import prefilter_by_ids, plan_salting
from simtally.plans.primary import join_with_master
from simtally.settings import EU, SECONDARY_MARKETS
from simtally.sources.batch_tables import BatchTable, UpsertTable, prune_to_dates
from simtally.sources.files import Folder, IntermediateTables
from simtally.streaming.lookups import prune_primary_master
from simtally.streaming.runner import StreamJob, StreamOptions

_ROUTES = {"primary_detail": outside_segment, "segment_detail": in_segment}
# A booking confirms a feed row if it is dated on the same day or up to this many days later.
_CONFIRMATION_DAYS = 2


def stream_segment_routing(
    spark: SparkSession,
    source: Folder,
    output: Folder | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Enrich incoming EU rows and append each to the primary or VCAS detail table.

    Each table commits batches independently, so a failure between the two writes does not
    create duplicates.
    """
    job = StreamJob(spark, source, output, options)
    schema = "row_id bigint, sim_no string, activation_date date, country string"
    tables = {
        name: BatchTable(spark, f"{job.output}/{name}", schema) for name in _ROUTES
    }

    def process_batch(feed: DataFrame, batch_id: int) -> None:
        with cached(
            join_with_master(prune_primary_master(job, feed), feed)
        ) as enriched_df:
            for name, route in _ROUTES.items():
                tables[name].write(route(enriched_df), batch_id)

    job.run(job.feed(EU).select("row_id", *ACTIVATION_KEYS), process_batch)
    return union_all(
        table.read().select(lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )


def stream_feed_dedup(
    spark: SparkSession,
    source: Folder,
    output: Folder | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Deduplicate EU rows by SIM ID and date, keeping the first received and counting ``copies``.

    ``dropDuplicates`` would keep whichever row is read first, which may not be the earliest.
    """
    job = StreamJob(spark, source, output, options)
    schema = (
        "sim_no string, activation_date date, row_id bigint, received_at timestamp_ntz, "
        "copies bigint"
    )
    first = F.min(struct("received_at", "row_id"))
    merge_exprs = {
        "row_id": first.row_id,
        "received_at": first.received_at,
        "copies": F.sum("copies"),
    }
    table = UpsertTable(
        spark, f"{job.output}/activations", schema, ACTIVATION_KEYS, merge_exprs
    )
    feed = job.feed(EU).select(
        *ACTIVATION_KEYS, "row_id", "received_at", lit(1).alias("copies")
    )
    job.run(feed.dropna(subset=ACTIVATION_KEYS), table.write)
    return table.read()


def stream_lookup_upsert(
    spark: SparkSession,
    source: Folder,
    output: Folder | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert the USA and THA SIM-to-country lookup. Older master rows never replace newer ones."""
    job = StreamJob(spark, source, output, options)
    schema = "market string, sim_no string, country string, load_seq bigint"
    merge_exprs = {name: last_loaded()[name] for name in ("country", "load_seq")}
    table = UpsertTable(
        spark, f"{job.output}/lookup", schema, ["sim_no", "market"], merge_exprs
    )
    job.run(
        job.master(*SECONDARY_MARKETS).filter(col("sim_no").isNotNull()), table.write
    )
    return table.read()


def _join_confirming_bookings(
    feed: DataFrame, bookings: DataFrame, how: str
) -> DataFrame:
    """Join each feed row to its earliest confirming booking.

    Each booking is exploded to the few feed dates it can confirm. This turns the range join into
    an equi-join with at most one match per feed row, even if a SIM ID has many bookings.
    """
    date_bounds = array(col("feed_date"), date_add("feed_date", _CONFIRMATION_DAYS))
    booking_date = col("activation_date")
    salting_plan = plan_salting(["feed_date", "sim_no"], feed)
    candidates = prune_to_dates(
        bookings, "activation_date", feed.select(explode(date_bounds))
    )
    earliest_bookings = (
        prefilter_by_ids(candidates, feed, salting_plan.left_rows)
        .withColumn("delay", explode(sequence(lit(0), lit(_CONFIRMATION_DAYS))))
        .groupBy("sim_no", date_sub(booking_date, "delay").alias("feed_date"))
        .agg(F.min(booking_date).alias("confirmed_date"))
    )
    return salting_plan.join(feed, earliest_bookings, how)


def confirmable(feed: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return stored feed rows that new bookings may confirm, pruning unrelated month partitions."""
    booking_date = col("activation_date")
    date_bounds = array(date_sub(booking_date, _CONFIRMATION_DAYS), booking_date)
    return prefilter_by_ids(
        prune_to_dates(feed, "feed_date", bookings.select(explode(date_bounds))),
        bookings,
    )


def stream_feed_confirmation(
    spark: SparkSession,
    source: Folder,
    output: Folder | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Return each dated EU feed row with its database booking date, or null if still unconfirmed.

    Either side can arrive arbitrarily late. A stream-stream outer join would not emit unconfirmed
    rows until the watermark passed them. Instead, both sides are persisted, and each micro-batch
    joins its feed rows to stored bookings, and its bookings to earlier feed rows, within the
    confirmation window.
    """
    job = StreamJob(spark, source, output, options)
    intermediates = IntermediateTables(spark, "confirmable")
    feed_schema = "row_id bigint, sim_no string, feed_date date"
    feed_table, booking_table = (
        BatchTable(
            spark,
            f"{job.output}/{name}",
            f"{schema}, month_start date",
            ["month_start"],
        )
        for name, schema in (
            ("reports", feed_schema),
            ("bookings", "sim_no string, activation_date date"),
        )
    )
    confirmation_table = UpsertTable(
        spark,
        f"{job.output}/confirmations",
        f"{feed_schema}, confirmed_date date",
        keys=["row_id", "sim_no", "feed_date"],
        merge={"confirmed_date": F.min("confirmed_date")},
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_feed_row = col("row_id").isNotNull()
        dated_df = batch_df.withColumns(
            {
                "feed_date": col("activation_date"),
                "month_start": month_start("activation_date"),
            }
        )
        feed_table.write(dated_df.filter(is_feed_row), batch_id)
        booking_table.write(dated_df.filter(~is_feed_row), batch_id)
        updates = _join_confirming_bookings(
            feed_table.read(batch_id), booking_table.read(), "left"
        )
        if batch_id > 0:
            new_bookings = booking_table.read(batch_id)
            prior_feed = intermediates.supersede(
                confirmable(feed_table.read(last=batch_id - 1), new_bookings)
            )
            updates = updates.unionByName(
                _join_confirming_bookings(prior_feed, new_bookings, "inner")
            )
        confirmation_table.write(updates, batch_id)

    input_df = union_all([job.feed(EU), job.primary_history()]).select(
        "row_id", *ACTIVATION_KEYS
    )
    job.run(input_df.dropna(subset=ACTIVATION_KEYS), process_batch)
    return confirmation_table.read()
