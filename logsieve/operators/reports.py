"""Aggregate reports over the ledger, records, exports, dead letters and run metrics.

Every report is a DataFrame-to-DataFrame function. Aggregations are plain
``groupBy``/``agg`` so Spark combines partially on the map side before the
shuffle; ordered running values over large inputs are computed in two levels
(coarse buckets, then inside each bucket) so that no single task receives a
whole table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsieve.functions import extract
from logsieve.functions import patterns as P


# ---------------------------------------------------------------- ledger ---

def status_counts(ledger: DataFrame) -> DataFrame:
    """Stored events per export status plus TOTAL; unexpected statuses count as REVIEW."""
    st = F.col("status")
    row = ledger.agg(
        F.count_if(st == P.SANITIZED).alias(P.SANITIZED),
        F.count_if(st == P.SANITIZED_2).alias(P.SANITIZED_2),
        F.count_if(~F.coalesce(st.isin(P.SANITIZED, P.SANITIZED_2), F.lit(False))).alias(P.REVIEW),
        F.count(F.lit(1)).alias("TOTAL"),
    )
    return row.unpivot([], [P.SANITIZED, P.SANITIZED_2, P.REVIEW, "TOTAL"], "status", "event_count")


def status_count_rows(events: DataFrame) -> DataFrame:
    """Exactly three rows, one per audit status, counting the given events (zeros too)."""
    st = F.col("status")
    row = events.agg(*[F.count_if(st == s).alias(s) for s in P.STATUSES])
    return row.unpivot([], list(P.STATUSES), "status", "event_count")


def route_queues(ledger: DataFrame) -> DataFrame:
    """event_id, status as stored, and its export queue."""
    return ledger.select("event_id", "status", extract.queue_for_status("status").alias("queue"))


def id_only() -> F.Column:
    """Whether a ledger row has nothing but its id, as an old layout left it."""
    return F.coalesce("tracker", "timestamp", "payload_size", "status").isNull() & F.col("routing_reasons").isNull()


def ledger_anomalies(ledger: DataFrame) -> DataFrame:
    """Id-only rows, unknown statuses and reasons that contradict the status."""
    st = F.col("status")
    reasons = F.coalesce(F.col("routing_reasons"), F.array().cast("array<string>"))
    unknown = ~F.coalesce(st.isin(*P.STATUSES), F.lit(False))
    mismatch = (
        ((st == P.SANITIZED) & (F.size(reasons) > 0))
        | ((st == P.SANITIZED_2) & ~((F.size(reasons) == 1) & (reasons[0] == P.REASON_YEAR_FIXED)))
        | ((st == P.REVIEW) & (F.size(reasons) == 0))
    )
    anomaly = (
        F.when(id_only(), F.lit("id_only"))
        .when(unknown, F.lit("unknown_status"))
        .when(mismatch, F.lit("reasons_mismatch"))
    )
    return ledger.select("event_id", "status", anomaly.alias("anomaly")).where(F.col("anomaly").isNotNull())


def ledger_reason_counts(ledger: DataFrame) -> DataFrame:
    """Ledger rows per routing reason (a row listing a reason twice counts once)."""
    return (
        ledger.select(F.explode(F.array_distinct("routing_reasons")).alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )


def _size_number(col: str = "payload_size") -> F.Column:
    digits = F.regexp_replace(F.col(col), ",", "")
    return F.when(digits.rlike(r"^[0-9]{1,18}$"), digits.cast("bigint"))


def payload_size_by_tracker(ledger: DataFrame) -> DataFrame:
    """Events with a usable size, total, mean and largest size per tracker."""
    sized = ledger.select("tracker", _size_number().alias("size")).where(F.col("size").isNotNull())
    return sized.groupBy("tracker").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum("size").alias("total_bytes"),
        F.avg("size").alias("avg_bytes"),
        F.max("size").alias("max_bytes"),
    )


def approx_size_quantiles(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 size per tracker with rank error about 1/accuracy."""
    sized = ledger.select("tracker", _size_number().alias("size")).where(F.col("size").isNotNull())
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return sized.groupBy("tracker").agg(F.count(F.lit(1)).alias("n_events"), q.alias("q")).select(
        "tracker", "n_events", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def daily_audit_counts(ledger: DataFrame) -> DataFrame:
    """Stored events per real calendar audit date and status (other dates as null)."""
    ts = F.col("timestamp")
    audit_date = F.when(ts.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(ts, "dd/MM/yyyy"))
    return (
        ledger.select(audit_date.alias("audit_date"), "status")
        .groupBy("audit_date", "status")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )


# ------------------------------------------------------------ exports ------

def duplicate_export_ids(parsed: DataFrame) -> DataFrame:
    """Ids on two or more readable queue lines, with line and file counts."""
    return (
        parsed.groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("file").alias("n_files"))
        .where(F.col("n_lines") >= 2)
    )


def export_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ids whose queue lines differ between two exports (queue, event_id, line).

    Each side is first counted per distinct (event_id, queue, line), so the
    join below is one-to-one on its keys however often an id repeats, and
    the per-id roll-up is a partial aggregate. Null ids (unreadable lines)
    are matched with each other like any other id.

    One row per differing id: ``change`` is 'added' (no line before),
    'dropped' (no line after), 'moved' (its lines sit in other queues) or
    'changed' (same queues, other line text or copy count); the queues on
    each side (sorted, distinct) and the line counts on each side.
    """
    keys = ["event_id", "queue", "line"]
    b = before.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_before"))
    a = after.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_after"))
    cond = [b[k].eqNullSafe(a[k]) for k in keys]
    both = b.join(a, cond, "full_outer").select(
        *[F.coalesce(b[k], a[k]).alias(k) for k in keys],
        F.coalesce("n_before", F.lit(0)).alias("n_before"),
        F.coalesce("n_after", F.lit(0)).alias("n_after"),
    )
    per_id = both.groupBy("event_id").agg(
        F.sum("n_before").alias("lines_before"),
        F.sum("n_after").alias("lines_after"),
        F.sum(F.abs(F.col("n_before") - F.col("n_after"))).alias("lines_differing"),
        F.array_sort(F.collect_set(F.when(F.col("n_before") > 0, F.col("queue")))).alias("queues_before"),
        F.array_sort(F.collect_set(F.when(F.col("n_after") > 0, F.col("queue")))).alias("queues_after"),
    )
    change = (
        F.when(F.col("lines_before") == 0, F.lit("added"))
        .when(F.col("lines_after") == 0, F.lit("dropped"))
        .when(F.col("queues_before") != F.col("queues_after"), F.lit("moved"))
        .otherwise(F.lit("changed"))
    )
    return per_id.where(F.col("lines_differing") > 0).select(
        "event_id",
        change.alias("change"),
        "queues_before",
        "queues_after",
        "lines_before",
        "lines_after",
    )


def reconcile(ledger: DataFrame, parsed: DataFrame) -> DataFrame:
    """Ids present on exactly one side: 'ledger_only' or 'export_only'."""
    left = ledger.select("event_id").distinct().withColumn("in_ledger", F.lit(True))
    right = parsed.select("event_id").distinct().withColumn("in_export", F.lit(True))
    both = left.join(right, "event_id", "full_outer")
    side = (
        F.when(F.col("in_export").isNull(), F.lit("ledger_only"))
        .when(F.col("in_ledger").isNull(), F.lit("export_only"))
    )
    return both.select("event_id", side.alias("side")).where(F.col("side").isNotNull())


def integrity_report(ledger: DataFrame, parsed_all: DataFrame) -> DataFrame:
    """Six checks of ledger/export agreement; all zero in a clean state.

    ``parsed_all`` holds every queue line with its parsed fields and a
    ``readable`` flag (see ``queues.parse_queue_lines``).
    """
    stored = ledger.groupBy("event_id").agg(F.count(F.lit(1)).alias("stored"))
    misrouted = F.col("readable") & (F.substring_index("file", "/", 1) != extract.queue_for_status("status"))
    lines = parsed_all.groupBy("event_id").agg(
        F.count_if("readable").alias("lines"), F.count_if(~F.col("readable")).alias("unreadable"), F.count_if(misrouted).alias("misrouted")
    )
    # One row per id; unreadable lines have none and form a row of their own.
    checks = {
        "ledger_duplicate_ids": F.count_if(F.col("stored") > 1),
        "export_duplicate_ids": F.count_if(F.col("lines") > 1),
        "ledger_only_ids": F.count_if(F.col("stored").isNotNull() & F.col("lines").isNull()),
        "export_only_ids": F.count_if(F.col("stored").isNull() & (F.col("lines") > 0)),
        "unreadable_lines": F.coalesce(F.sum("unreadable"), F.lit(0)),
        "misrouted_lines": F.coalesce(F.sum("misrouted"), F.lit(0)),
    }
    row = stored.join(lines, "event_id", "full_outer").agg(*(n.cast("bigint").alias(name) for name, n in checks.items()))
    return row.unpivot([], list(checks), "check", "n")


# ------------------------------------------------------- dead letters ------

def dead_letter_ranges(records: DataFrame, ts_utc: F.Column | None = None) -> DataFrame:
    """Unprocessable records (null text, else null id) as ranges per source and error."""
    error = (
        F.when(F.col("raw_text").isNull(), F.lit(P.ERROR_NULL_TEXT))
        .when(F.col("event_id").isNull(), F.lit(P.ERROR_NULL_ID))
    )
    bad = records.select("source", "block", "seq", "event_id", error.alias("error")).where(
        F.col("error").isNotNull()
    )
    pos = F.struct("block", "seq", "event_id")
    stamp = ts_utc if ts_utc is not None else F.lit(dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return (
        bad.groupBy("source", "error")
        .agg(F.min(pos).alias("lo"), F.max(pos).alias("hi"), F.count(F.lit(1)).alias("event_count"))
        .select(
            "source",
            "error",
            F.col("lo.event_id").alias("event_id_first"),
            F.col("hi.event_id").alias("event_id_last"),
            "event_count",
            stamp.alias("ts_utc"),
        )
    )


def dead_letter_summary(dead_letters: DataFrame) -> DataFrame:
    """Per error text: groups, skipped events, first and last occurrence."""
    ts = F.col("ts_utc").try_cast("timestamp")
    return (
        dead_letters.distinct()
        .groupBy("error")
        .agg(
            F.count(F.lit(1)).alias("n_groups"),
            F.sum("event_count").alias("n_events"),
            F.min(ts).alias("first_ts"),
            F.max(ts).alias("last_ts"),
        )
    )


def quantile_bucketer(keys: DataFrame, col: str, n_buckets: int | None = None):
    """A monotone bucket function for ``col``, cut at approximate quantiles of ``keys``.

    Buckets hold about the same number of keys, so a window partitioned by
    bucket spreads a sort over ``n_buckets`` tasks. The returned function
    builds a balanced comparison tree (depth log2 of the number of cuts) and
    must be applied to values of the same type as ``col``.
    """
    if n_buckets is None:
        parts = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        n_buckets = min(max(parts, 16), 1024)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    nonnull = keys.select(F.col(col).alias("k")).where(F.col("k").isNotNull())
    # Quantiles are doubles; the one nearest the largest 64-bit id lies just above it.
    cuts = sorted({min(int(v), 2**63 - 1) for v in nonnull.approxQuantile("k", probs, 0.5 / n_buckets) if v is not None})

    def bucket(c: F.Column) -> F.Column:
        def node(lo: int, hi: int) -> F.Column:
            # Number of cuts <= c, knowing it lies in [lo, hi].
            if lo == hi:
                return F.lit(lo)
            mid = (lo + hi) // 2
            return F.when(c >= F.lit(cuts[mid]), node(mid + 1, hi)).otherwise(node(lo, mid))

        return node(0, len(cuts))

    return bucket


def _prefix_before(per_bucket: DataFrame, value: str) -> DataFrame:
    # per_bucket has one row per bucket: a small table, summed in bucket order.
    w = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    return per_bucket.select("b", F.coalesce(F.sum(value).over(w), F.lit(0)).alias("before"))


def count_points_in_ranges(points: DataFrame, ranges: DataFrame, key: str = "event_id") -> DataFrame:
    """For each row of ``ranges`` (with ``lo`` and ``hi``), count points with lo <= key <= hi.

    Exact and without a range join: boundaries and points are merged in key
    order inside quantile buckets; a running count plus the totals of earlier
    buckets gives the number of points below each lo and up to each hi.
    """
    bucket = quantile_bucketer(points, key)
    pts = points.select(F.col(key).alias("x")).where(F.col("x").isNotNull())
    ranged = ranges.withColumn("_rid", F.monotonically_increasing_id())
    bounds = ranged.select("_rid", F.col("hi").alias("x"), F.lit(1).alias("sign")).unionByName(
        ranged.select("_rid", F.col("lo").alias("x"), F.lit(-1).alias("sign"))
    )
    # Points have sign 0, so at the same key they sort after a lo and before a hi.
    p_rows = pts.select(bucket(F.col("x")).alias("b"), "x", F.lit(None).cast("long").alias("_rid"), F.lit(0).alias("sign"))
    b_rows = bounds.select(bucket(F.col("x")).alias("b"), "x", "_rid", "sign")
    rows = p_rows.unionByName(b_rows)
    is_point = (F.col("sign") == 0).cast("int")
    # Totals of every bucket that holds a point or a boundary, so a boundary in
    # a bucket without points still sees all points of earlier buckets.
    prior = _prefix_before(rows.groupBy("b").agg(F.sum(is_point).alias("n")), "n")
    w = Window.partitionBy("b").orderBy("x", "sign").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = rows.withColumn("run", F.sum(is_point).over(w)).where("sign != 0")
    counted = counted.join(prior, "b", "left").select(
        "_rid", (F.col("sign") * (F.coalesce("before", F.lit(0)) + F.col("run"))).alias("part")
    )
    totals = counted.groupBy("_rid").agg(F.sum("part").alias("n_points"))
    return ranged.join(totals, "_rid", "left").drop("_rid").withColumn(
        "n_points", F.coalesce(F.col("n_points"), F.lit(0)).cast("bigint")
    )


def points_covered(points: DataFrame, ranges: DataFrame, key: str = "event_id") -> DataFrame:
    """Rows of ``points`` whose key lies in at least one [lo, hi] range of ``ranges``.

    A sweep: +1 at each lo, -1 after each hi; a key is covered when the sum of
    deltas at or before it is positive. Deltas and distinct keys are merged in
    key order inside quantile buckets, so no range join is needed.
    """
    keys = points.select(F.col(key).alias("x")).where(F.col("x").isNotNull()).distinct()
    bucket = quantile_bucketer(keys, "x")
    deltas = (
        ranges.select(F.col("lo").alias("x"), F.lit(-1).alias("place"), F.lit(1).alias("d"))
        .unionByName(ranges.select(F.col("hi").alias("x"), F.lit(1).alias("place"), F.lit(-1).alias("d")))
        .groupBy("x", "place")
        .agg(F.sum("d").alias("d"))
    )
    # At the same key, ranges begin before the key (place 0) and end after it.
    d_rows = deltas.select(bucket(F.col("x")).alias("b"), "x", "place", "d")
    k_rows = keys.select(bucket(F.col("x")).alias("b"), "x", F.lit(0).alias("place"), F.lit(0).alias("d"))
    rows = k_rows.unionByName(d_rows)
    # Delta totals of every bucket that holds a key or a delta, so a key in a
    # bucket without deltas still sees all deltas of earlier buckets.
    prior = _prefix_before(rows.groupBy("b").agg(F.sum("d").alias("bd")), "bd")
    w = Window.partitionBy("b").orderBy("x", "place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = rows.withColumn("run", F.sum("d").over(w)).where("place = 0")
    covered = run.join(prior, "b", "left").where(F.coalesce("before", F.lit(0)) + F.col("run") > 0)
    return points.join(covered.select(F.col("x").alias(key)), key, "left_semi")


def dead_letter_recovery(dead_letters: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per distinct dead-letter row, the number of ledger ids inside its range."""
    dl = dead_letters.distinct()
    ranges = dl.withColumns(
        {
            "lo": F.least("event_id_first", "event_id_last"),
            "hi": F.greatest("event_id_first", "event_id_last"),
        }
    )
    counted = count_points_in_ranges(ledger.select("event_id"), ranges)
    return counted.select(
        "event_id_first", "event_id_last", "event_count", "error", "ts_utc",
        F.col("n_points").alias("n_ledger_ids"),
    )


# ------------------------------------------------------- run metrics -------

def latest_batch_rows(batch_metrics: DataFrame) -> DataFrame:
    """Per (run_id, batch_id) the latest written row (ties: more events, then more skipped)."""
    cols = [c for c in batch_metrics.columns if c not in ("run_id", "batch_id")]
    rank = F.struct("written_at", "events_audited", "skipped_events", *[c for c in cols if c not in (
        "written_at", "events_audited", "skipped_events")])
    won = batch_metrics.groupBy("run_id", "batch_id").agg(F.max(rank).alias("w"))
    return won.select("run_id", "batch_id", *[F.col(f"w.{c}").alias(c) for c in cols])


def progress_report(batch_metrics: DataFrame) -> DataFrame:
    """Running totals per run in batch order: events, skipped, mark, status counts."""
    kept = latest_batch_rows(batch_metrics)
    w = Window.partitionBy("run_id").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    z = F.lit(0)
    return kept.select(
        "run_id",
        "batch_id",
        F.sum("events_audited").over(w).alias("cum_events"),
        F.sum("skipped_events").over(w).alias("cum_skipped"),
        F.max("last_audited_event_id").over(w).alias("mark"),
        F.sum(F.coalesce("sanitized_count", z)).over(w).alias("cum_sanitized"),
        F.sum(F.coalesce("sanitized_2_count", z)).over(w).alias("cum_sanitized_2"),
        F.sum(F.coalesce("review_count", z)).over(w).alias("cum_review"),
    )


def run_summary(batch_metrics: DataFrame) -> DataFrame:
    """Per run: batches, events, skipped, final mark, start, finish, seconds and rate."""
    kept = latest_batch_rows(batch_metrics)
    agg = kept.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.sum("events_audited").alias("events"),
        F.sum("skipped_events").alias("skipped"),
        F.max("last_audited_event_id").alias("mark"),
        F.min("written_at").alias("started"),
        F.max("written_at").alias("finished"),
    )
    seconds = (F.unix_micros("finished") - F.unix_micros("started")) / F.lit(1_000_000.0)
    return agg.withColumn("seconds", seconds).withColumn(
        "rate", F.when(F.col("seconds") != 0, F.col("events") / F.col("seconds"))
    )


# ------------------------------------------------------------ records ------

def duplicate_record_ids(records: DataFrame) -> DataFrame:
    """Ids found at two or more distinct record positions, with their source count."""
    pos = records.where(F.col("event_id").isNotNull()).select("event_id", "source", "block", "seq").distinct()
    return (
        pos.groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("n_records"), F.count_distinct("source").alias("n_sources"))
        .where(F.col("n_records") >= 2)
    )


def replay_conflicts(records_with_body: DataFrame) -> DataFrame:
    """Ids delivered with two or more distinct bodies; ``body`` may be a digest."""
    return (
        records_with_body.groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("n_records"), F.count_distinct("body").alias("n_bodies"))
        .where(F.col("n_bodies") >= 2)
    )


def ingest_stats(records: DataFrame, new: DataFrame) -> DataFrame:
    """Per source: processable records, new events among them, and duplicates."""
    per_source = records.groupBy("source").agg(F.count(F.lit(1)).alias("n_records"))
    per_new = new.groupBy("source").agg(F.count(F.lit(1)).alias("n_new"))
    out = per_source.join(per_new, "source", "left").withColumn("n_new", F.coalesce("n_new", F.lit(0)).cast("bigint"))
    return out.select("source", "n_records", "n_new", (F.col("n_records") - F.col("n_new")).alias("n_duplicate"))


def approx_distinct_ids(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and estimated distinct ids per source (HyperLogLog++, ~1% standard error)."""
    return records.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("event_id", rsd).cast("double").alias("distinct_ids_est"),
    )


def prefix_max_before(keys: DataFrame, order_col: str, value_col: str, bucket: F.Column) -> DataFrame:
    """For each distinct ``order_col`` value, the max ``value_col`` of rows strictly earlier.

    ``bucket`` must be a monotone coarse function of ``order_col`` (for example
    its hour). Values are first reduced per distinct order value, then a running
    max inside each bucket is combined with the max of all earlier buckets.
    """
    per_key = keys.groupBy(order_col).agg(F.max(value_col).alias("mx")).withColumn("bk", bucket)
    per_bucket = per_key.groupBy("bk").agg(F.max("mx").alias("bmx"))
    prior = per_bucket.withColumn(
        "prior", F.max("bmx").over(Window.orderBy("bk").rowsBetween(Window.unboundedPreceding, -1))
    ).select("bk", "prior")
    w = Window.partitionBy("bk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    inside = per_key.withColumn("run", F.max("mx").over(w))
    return inside.join(prior, "bk").select(
        order_col, F.greatest("run", "prior").alias("max_before")
    )


def mark_resume_loss(records: DataFrame) -> DataFrame:
    """Rows that arrived after a larger id had arrived (strictly earlier received_at)."""
    rows = records.where(F.col("event_id").isNotNull()).select(
        "source", "block", "seq", "event_id", "received_at"
    ).distinct()
    before = prefix_max_before(rows, "received_at", "event_id", F.date_trunc("hour", F.col("received_at")))
    return (
        rows.join(before, "received_at")
        .where(F.col("max_before") > F.col("event_id"))
        .select("source", "block", "seq", "event_id", "received_at", F.col("max_before").alias("max_earlier_id"))
    )


def id_range(col: str, width: int) -> F.Column:
    """Index of the range of ``width`` consecutive ids holding ``col``: floor division in exact long math."""
    return F.expr(f"`{col}` div {int(width)}L - if(`{col}` % {int(width)}L < 0, 1L, 0L)")


def late_arrival_report(records: DataFrame, id_width: int = 10_000, late_days: float = 1.0) -> DataFrame:
    """Per spool file: how long after the files holding neighbouring ids it arrived.

    Ids are cut into ranges of ``id_width`` consecutive ids. In each range, a
    file's peer arrival is the exact median arrival of the other files with ids
    in that range, and its lag is its own arrival minus that median (positive
    when it came later). Per file: records placed (rows with an id and an
    arrival time, each delivered position once), ranges it has ids in, ranges
    shared with other files, ``days_late`` (record-weighted mean lag over
    shared ranges, in days),
    ``max_days_late``, and ``late_records`` (records in ranges where it lagged
    by ``late_days`` or more).

    Records are reduced to one row per (range, file) before any shuffle, so a
    hot id or file costs one row per range. The median of the others comes
    from ranks in one window per range: only the rows around the middle are
    read, so nothing is collected per group.
    """
    placed = (
        records.where(F.col("event_id").isNotNull() & F.col("received_at").isNotNull())
        .select("source", "block", "seq", "event_id", "received_at")
        .distinct()
    )
    per_file = placed.groupBy(id_range("event_id", id_width).alias("id_range"), "source").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("received_at").alias("arrived"),
    ).withColumn("t", F.unix_micros("arrived"))
    order = Window.partitionBy("id_range").orderBy("t", "source")
    whole = Window.partitionBy("id_range")
    ranked = per_file.withColumns(
        {"r": F.row_number().over(order) - 1, "m": F.count(F.lit(1)).over(whole)}
    ).withColumn("q", F.expr("m div 2"))
    r, m, q = F.col("r"), F.col("m"), F.col("q")

    def at(offset: int) -> F.Column:
        return F.max(F.when(r == q + offset, F.col("t"))).over(whole)

    below, mid, above = at(-1), at(0), at(1)
    # Sorted arrivals a[0..m-1], q = m div 2, without the file's own a[r]: the
    # m-1 others have their lower middle value at a[q-1] when r is above it,
    # else at a[q]; for an odd m the median is the mean of that value and the
    # upper middle one, a[q] when r is above it, else a[q+1].
    low = F.when(q - 1 < r, below).otherwise(mid)
    high = F.when(q < r, mid).otherwise(above)
    peer = F.when(m < 2, F.lit(None)).when(m % 2 == 0, low).otherwise((low + high) / 2)
    lagged = ranked.withColumn("lag", (F.col("t") - peer) / F.lit(86_400_000_000.0))
    shared = F.col("lag").isNotNull()
    return lagged.groupBy("source").agg(
        F.min("arrived").alias("received_at"),
        F.sum("n").alias("records"),
        F.count(F.lit(1)).alias("id_ranges"),
        F.count_if(shared).alias("shared_ranges"),
        F.round(F.sum(F.col("n") * F.col("lag")) / F.sum(F.when(shared, F.col("n"))), 3).alias("days_late"),
        F.round(F.max("lag"), 3).alias("max_days_late"),
        F.coalesce(F.sum(F.when(F.col("lag") >= late_days, F.col("n"))), F.lit(0)).cast("bigint").alias(
            "late_records"
        ),
    )


def source_quality_report(audited: DataFrame) -> DataFrame:
    """Outcome mix per source: clean, corrected, review, PII and oversize rows."""
    st = F.col("status")
    reasons = F.col("routing_reasons")
    return (
        audited.groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_if(st == P.SANITIZED).alias("n_sanitized"),
            F.count_if(st == P.SANITIZED_2).alias("n_corrected"),
            F.count_if(st == P.REVIEW).alias("n_review"),
            F.count_if(F.array_contains(reasons, P.REASON_PII)).alias("n_pii"),
            F.count_if(F.array_contains(reasons, P.REASON_TOO_LARGE)).alias("n_oversize"),
        )
        .withColumn("review_share", F.col("n_review") / F.col("n_records"))
    )


def reason_breakdown(audited: DataFrame) -> DataFrame:
    """Events per (tracker, routing reason)."""
    return (
        audited.select("tracker", F.explode(F.array_distinct("routing_reasons")).alias("reason"))
        .groupBy("tracker", "reason")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )


def tracker_status_counts(audited: DataFrame) -> DataFrame:
    """Events per (tracker, status)."""
    return audited.groupBy("tracker", "status").agg(F.count(F.lit(1)).alias("event_count"))


def rejects_by_source(rejects: DataFrame) -> DataFrame:
    """Framing rejects per file and reason, with distinct ids."""
    return rejects.groupBy("source", "reject_reason").agg(
        F.count(F.lit(1)).alias("n_rejects"), F.count_distinct("event_id").alias("n_ids")
    )


def encoding_damage_by_source(lines: DataFrame) -> DataFrame:
    """Per file: lines, CR-terminated lines, U+FFFD lines, non-ASCII lines, widest line in bytes."""
    line = F.col("line")
    return lines.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(line.endswith("\r")).alias("n_crlf"),
        F.count_if(line.contains("�")).alias("n_replacement"),
        F.count_if(F.octet_length(line) != F.length(line)).alias("n_non_ascii"),
        F.max(F.octet_length(line)).cast("bigint").alias("max_line_bytes"),
    )


def high_water_mark(new_ids: DataFrame, previous: int = -1) -> DataFrame:
    """mark = greatest(0, previous, largest new id); new_count = number of new ids."""
    return new_ids.agg(
        F.greatest(F.lit(0).cast("bigint"), F.lit(previous).cast("bigint"), F.max("event_id")).alias("mark"),
        F.count(F.lit(1)).alias("new_count"),
    )
