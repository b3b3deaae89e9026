"""Frame multi-line event records out of a table of log lines.

Input lines carry ``source`` (file), ``block`` (file split offset), ``seq``
(position inside the split) and ``line``; ``(block, seq)`` order within a
source is file order. The rules are those of a sequential reader:

* a valid header (``--- START EVENT <digits> ---``, any tail) opens a record and
  discards an open one (``truncated``);
* any other line starting ``--- START EVENT`` is skipped and changes nothing
  (``bad_header``);
* a line starting ``--- END EVENT`` while a record is open is appended and
  emits the record; its id is not checked;
* any other line is appended to the open record, if any; a record that reaches
  51 lines before its END, START included, is discarded (``too_many_lines``);
* a record still open at the end of its source is lost (``truncated``).

How it runs on Spark, without ever putting a whole file in one task:

1. Phase one: one window per part of a file, ordered by ``seq``, gives each
   line its header within the part and running counts. A part is a range of
   ``RANGE_LINES`` lines of one split ``(source, block)``, so a hot file is
   spread over many tasks, also if it is compressed and arrives as one split.
   From here on, "split" means such a part. Lines that can belong to a record
   (at most 51 per header) are grouped per split and header on the same partitioning, with no further
   shuffle, and written once as a table of bounded pieces.
2. Phase two reads the pieces: a small table with one row per split carries
   the record left open at each split's end (window over splits, ordered by
   block); pieces decided inside their split become outcomes directly, and
   only the few records that cross a split boundary are regrouped by header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsieve.functions import patterns as P
from logsieve.functions import text
from logsieve.sources import fs

RECORD = "record"
OUTCOME_COLUMNS = ("source", "block", "seq", "event_id", "outcome", "raw_text")
MAX_LINES = P.MAX_RECORD_LINES + 1  # START plus 50 body lines is the first that overflows
RANGE_LINES = 1 << 18
SPLIT = ("source", "block", "part")
BLOCK_MARKER = -(2**62)  # piece key of the one summary row every split writes
LAST_LINES = "source string, block long, g long, last_lines array<struct<seq: long, text: string>>"  # of pieces, for ``last_lines``


def _with_part(rows: DataFrame) -> DataFrame:
    """Add ``part``, the range of lines of its split that a position lies in."""
    return rows.withColumn("part", F.expr(f"seq div {RANGE_LINES}"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Per line: text without one trailing CR, header digits, bad-header and END flags."""
    t = text.drop_trailing_cr("line")
    is_start = t.startswith(P.START_PREFIX)
    digits = F.when(is_start, F.regexp_extract(t, P.HEADER, 1))
    return lines.select(
        *SPLIT,
        "seq",
        t.alias("text"),
        F.when(digits != "", digits).alias("hdr_digits"),
        (is_start & (digits == "")).alias("bad_header"),
        t.startswith(P.END_PREFIX).alias("is_end"),
    )


def _split_pieces(classified: DataFrame) -> DataFrame:
    """Phase one: one window per file split, then bounded pieces per split and header.

    Per line, inside its split: the last header so far (``hl_seq``), running
    counts of counted lines and END lines, and the split's last header. Lines
    that can still belong to a record (before the group's first END, at most
    51 counted lines) are grouped per split and ``g``: ``g`` is the header's
    seq, -1 for the lines before the split's first header (the continuation
    of a record opened earlier), and ``-2 - seq`` for each bad header line. Of
    the bad header lines inside an open record, its piece holds only the line
    count at the first (``bad_k``), however many there are. The piece that a record
    still open at the split's end may have also holds its lines with their
    seq (``last_lines``). Every split also writes one ``BLOCK_MARKER`` row with
    its first seq and line count, so splits without records still appear.
    The aggregation runs on the window's partitioning, so the whole phase is
    one scan and one shuffle of the lines.
    """
    order = Window.partitionBy(*SPLIT).orderBy("seq")
    run = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*SPLIT)
    valid = F.col("hdr_digits").isNotNull()
    df = classified.withColumns(
        {
            "nx": F.when(F.col("bad_header"), 0).otherwise(1),
            "e": F.when(F.col("is_end"), 1).otherwise(0),
        }
    )
    df = df.withColumns(
        {
            "hl_seq": F.last(F.when(valid, F.col("seq")), ignorenulls=True).over(run),
            "hl_digits": F.last("hdr_digits", ignorenulls=True).over(run),
            "cum_nx": F.sum("nx").over(run),
            "cum_e": F.sum("e").over(run),
            "blk_last": F.max(F.when(valid, F.col("seq"))).over(whole),
            "blk_first": F.min("seq").over(whole),
            "blk_lines": F.count(F.lit(1)).over(whole),
        }
    )
    df = df.withColumns(
        {
            "nx_at_h": F.last(F.when(valid, F.col("cum_nx")), ignorenulls=True).over(run),
            "e_at_h": F.last(F.when(valid, F.col("cum_e")), ignorenulls=True).over(run),
        }
    )
    local = F.col("hl_seq").isNotNull()
    k = F.when(local, F.col("cum_nx") - F.col("nx_at_h") + 1).otherwise(F.col("cum_nx"))
    e_before = F.when(local, F.col("cum_e") - F.col("e_at_h")).otherwise(F.col("cum_e")) - F.col("e")
    bad = F.col("bad_header")
    keep = ~bad & (e_before == 0) & (k <= MAX_LINES)
    # A bad header line falls inside the open record while it has at most 50 lines.
    bad_inside = bad & (e_before == 0) & (k < MAX_LINES)
    g_main = F.when(local, F.col("hl_seq")).otherwise(F.lit(-1).cast("bigint"))
    groups = F.array_compact(
        F.array(
            F.when(keep | bad_inside, g_main),
            F.when(bad, -2 - F.col("seq")),
            F.when(F.col("seq") == F.col("blk_first"), F.lit(BLOCK_MARKER).cast("bigint")),
        )
    )
    from_last = F.col("blk_last").isNull() | (F.col("seq") >= F.col("blk_last"))
    rows = df.select(
        *SPLIT, F.explode(groups).alias("g"), k.alias("k"), "e", F.when(~bad, F.col("text")).alias("text"),
        F.when(~bad & from_last, F.col("seq")).alias("last_seq"), "hl_digits", "blk_last", "blk_first", "blk_lines",
    )
    counted = F.col("text").isNotNull()
    return rows.groupBy(*SPLIT, "g").agg(
        F.first("hl_digits").alias("digits"),
        F.collect_list(F.when(counted, F.struct("k", "e", "text"))).alias("lines"),
        F.collect_list(F.when(F.col("last_seq").isNotNull(), F.struct(F.col("last_seq").alias("seq"), "text"))).alias("last_lines"),
        F.min(F.when(~counted, F.col("k"))).alias("bad_k"),
        F.max("e").alias("has_end"),
        F.max("k").alias("max_k"),
        F.max("blk_last").alias("blk_last"),
        F.max("blk_first").alias("blk_first"),
        F.max("blk_lines").alias("blk_lines"),
    )


def _carry(pieces: DataFrame) -> DataFrame:
    """Phase two, on a small table: the record left open at the start of each split.

    ``c_hdr`` is the open record's header (block, seq, digits), ``c_nx`` its
    counted lines so far and ``c_e`` the END lines it already saw (non-zero
    means it is closed). Only split-level columns are read.
    """
    per_block = pieces.where(F.col("g") >= -1).groupBy(*SPLIT).agg(
        F.max(F.when(F.col("g") >= 0, F.struct("g", "has_end", "max_k", "digits"))).alias("tail"),
        F.max(F.when(F.col("g") == -1, F.struct("has_end", "max_k"))).alias("lead"),
    )
    has_hdr = F.col("tail").isNotNull()
    per_block = per_block.select(
        *SPLIT,
        has_hdr.alias("has_hdr"),
        F.when(has_hdr, F.struct(F.col("block").alias("b"), F.col("tail.g").alias("s"), F.col("tail.digits").alias("d")))
        .alias("hdr_here"),
        F.when(has_hdr, F.col("tail.max_k")).otherwise(F.coalesce(F.col("lead.max_k"), F.lit(0))).alias("contrib_nx"),
        F.when(has_hdr, F.col("tail.has_end")).otherwise(F.coalesce(F.col("lead.has_end"), F.lit(0))).alias("contrib_e"),
    )
    by_block = Window.partitionBy("source").orderBy("block", "part")
    run = by_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_block = per_block.withColumns(
        {
            "grp": F.sum(F.col("has_hdr").cast("long")).over(run),
            "hdr": F.last("hdr_here", ignorenulls=True).over(run),
        }
    )
    in_grp = Window.partitionBy("source", "grp").orderBy("block", "part").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    per_block = per_block.withColumns(
        {"run_nx": F.sum("contrib_nx").over(in_grp), "run_e": F.sum("contrib_e").over(in_grp)}
    )
    return per_block.select(
        *SPLIT,
        F.lag("hdr", 1).over(by_block).alias("c_hdr"),
        F.lag("run_nx", 1).over(by_block).alias("c_nx"),
        F.lag("run_e", 1).over(by_block).alias("c_e"),
    )


def _outcome(lines: F.Column, reject_bad_inside: bool) -> tuple[F.Column, F.Column]:
    has_end = F.exists(lines, lambda x: x["e"] == 1)
    max_k = F.array_max(F.transform(lines, lambda x: x["k"]))
    outcome = F.when(has_end, F.lit(RECORD))
    if reject_bad_inside:
        outcome = F.when(has_end & F.col("bad_k").isNotNull(), F.lit(P.REJECT_BAD_HEADER)).when(has_end, F.lit(RECORD))
    outcome = outcome.when(max_k >= MAX_LINES, F.lit(P.REJECT_TOO_MANY_LINES)).otherwise(
        F.lit(P.REJECT_TRUNCATED)
    )
    body = F.concat(F.array_join(F.transform(F.array_sort(lines), lambda x: x["text"]), "\n"), F.lit("\n"))
    return outcome, F.when(outcome == RECORD, body)


def _framed(groups: DataFrame, reject_bad_inside: bool = False) -> DataFrame:
    outcome, body = _outcome(F.col("lines"), reject_bad_inside)
    outcome = F.when(F.col("is_bad"), F.lit(P.REJECT_BAD_HEADER)).otherwise(outcome)
    return groups.select(
        "source",
        F.col("hdr_block").alias("block"),
        F.col("hdr_seq").alias("seq"),
        F.col("digits").try_cast("bigint").alias("event_id"),
        outcome.alias("outcome"),
        body.alias("raw_text"),
    )


def assemble(pieces: DataFrame, reject_bad_inside: bool = False) -> DataFrame:
    """Phase two: settle records from the written pieces of phase one.

    Pieces whose record is decided inside their split (an END, 51 lines, or a
    later header in the split) become outcomes directly, with no shuffle.
    Only records still open at a split's end are joined with the small carry
    table and regrouped by header. So the pieces are read once for each of the
    two, and their narrow columns once more for the carry table. With ``reject_bad_inside``, a record that
    contains a malformed START line is rejected as ``bad_header`` instead of
    being emitted.
    """
    g = F.col("g")
    settled = (g < F.coalesce(F.col("blk_last"), g)) | (F.col("has_end") == 1) | (F.col("max_k") >= MAX_LINES)
    is_record, is_bad = g >= 0, (g <= -2) & (g > BLOCK_MARKER)
    done = pieces.where((is_record & settled) | is_bad).select(
        "source", F.col("block").alias("hdr_block"), F.when(is_bad, -2 - g).otherwise(g).alias("hdr_seq"),
        F.when(is_record, F.col("digits")).alias("digits"), "bad_k", "lines", is_bad.alias("is_bad"),
    )
    carry = _carry(pieces).where(
        F.col("c_hdr").isNotNull() & (F.col("c_e") == 0) & (F.col("c_nx") < MAX_LINES)
    )
    # Each piece at a split border with its record's header and the lines counted before it.
    here = F.struct(F.col("block").alias("b"), g.alias("s"), F.col("digits").alias("d"))
    at_border = (
        pieces.where((is_record & ~settled) | (g == -1))
        .select(*SPLIT, "g", "digits", "bad_k", "lines")
        .join(carry, list(SPLIT), "left")
        .select(
            "source", "bad_k", "lines", F.when(is_record, here).otherwise(F.col("c_hdr")).alias("hdr"),
            F.when(is_record, 0).otherwise(F.col("c_nx")).alias("before"),
        )
        .where(F.col("hdr").isNotNull())
    )
    bad_k = F.col("bad_k") + F.col("before")
    shifted = F.transform(
        "lines", lambda x: F.struct((x["k"] + F.col("before")).alias("k"), x["e"].alias("e"), x["text"].alias("text"))
    )
    crossing = (
        at_border.select(
            "source", F.col("hdr.b").alias("hdr_block"), F.col("hdr.s").alias("hdr_seq"), F.col("hdr.d").alias("digits"),
            F.when(bad_k < MAX_LINES, bad_k).alias("bad_k"), F.filter(shifted, lambda x: x["k"] <= MAX_LINES).alias("lines"),
        )
        .groupBy("source", "hdr_block", "hdr_seq")
        .agg(
            F.first("digits", ignorenulls=True).alias("digits"), F.min("bad_k").alias("bad_k"),
            F.flatten(F.collect_list("lines")).alias("lines"), F.lit(False).alias("is_bad"),
        )
    )
    return _framed(done.unionByName(crossing), reject_bad_inside)


def frame_pieces(lines: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Run phase one, write its pieces to ``work_dir`` and return them read back.

    ``work_dir`` defaults to a fresh folder that is removed with the session.
    Writing cuts the lineage: the lines are scanned and shuffled once, and
    phase two reads only the columns it needs.
    """
    spark = lines.sparkSession
    work_dir = work_dir or f"{fs.new_session_dir(spark, 'framing')}/pieces"
    # Shuffle the raw lines by split before classifying them: phase one needs
    # this partitioning anyway, so no exchange is added, and the per-line
    # parsing runs on the shuffled partitions even when the input arrives in
    # a few large unsplittable files.
    by_split = _with_part(lines).repartition(*SPLIT)
    _split_pieces(classify_lines(by_split)).write.parquet(work_dir)
    return spark.read.parquet(work_dir)


def last_lines(pieces: DataFrame) -> DataFrame:
    """Lines that may belong to a record still open at the end of their split: source, block, seq, line.

    Framing drops one CR from the end of every line, so these get one to lose.
    """
    rows = pieces.where(F.col("g") >= -1).select("source", "block", F.explode("last_lines").alias("at"))
    return rows.select("source", "block", "at.seq", F.concat("at.text", F.lit("\r")).alias("line"))


def split_line_counts(pieces: DataFrame) -> DataFrame:
    """Per ``source`` and ``block``: first seq, number of lines and lines in earlier blocks of the file."""
    marks = pieces.where(F.col("g") == BLOCK_MARKER).groupBy("source", "block").agg(
        F.min("blk_first").alias("blk_first"), F.sum("blk_lines").alias("blk_lines")
    )
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return marks.withColumn("offset", F.coalesce(F.sum("blk_lines").over(before), F.lit(0)))


def frame_outcomes(lines: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Every framing outcome: emitted records and rejects, one row each.

    Columns: source, block and seq of the START line (of the bad line for
    ``bad_header``), event_id (null beyond 64 bits and for bad headers),
    outcome (``record``, ``truncated``, ``too_many_lines`` or ``bad_header``)
    and raw_text (record lines each followed by LF; null for rejects).
    """
    return assemble(frame_pieces(lines, work_dir))


def records_of(outcomes: DataFrame) -> DataFrame:
    """Emitted records of ``frame_outcomes``: source, block, seq, event_id, raw_text."""
    return outcomes.where(F.col("outcome") == RECORD).select("source", "block", "seq", "event_id", "raw_text")


def rejects_of(outcomes: DataFrame) -> DataFrame:
    """Rejects of ``frame_outcomes``, without raw text."""
    return outcomes.where(F.col("outcome") != RECORD).select(
        "source", "block", "seq", "event_id", F.col("outcome").alias("reject_reason")
    )


def frame_lines(lines: DataFrame) -> DataFrame:
    """Records framed from lines: source, block, seq (of START), event_id, raw_text."""
    return records_of(frame_outcomes(lines))


def framing_rejects(lines: DataFrame) -> DataFrame:
    """What framing throws away: truncated, too_many_lines and bad_header rows."""
    return rejects_of(frame_outcomes(lines))


def lines_of_records(lines: DataFrame, pieces: DataFrame, records: DataFrame) -> DataFrame:
    """The lines that make up the given framed records, as they came.

    ``pieces`` are those of ``frame_pieces`` for the same lines; ``records``
    are positions (source, block, seq) of emitted records. A mark before each
    record's START, and one at the start of each split that such a record runs
    into, open it; its END closes it. So the lines are shuffled once, by split.
    """
    first_seq = F.lit(-(2**63)).cast("bigint")
    starts = _with_part(records.select("source", "block", "seq")).select(*SPLIT, "seq")
    header = F.col("c_hdr.b").alias("hdr_block"), F.col("c_hdr.s").alias("hdr_seq")
    running = _carry(pieces).where(F.col("c_hdr").isNotNull() & (F.col("c_e") == 0)).select(*SPLIT, *header)
    of_records = starts.select("source", F.col("block").alias("hdr_block"), F.col("seq").alias("hdr_seq"))
    continued = running.join(of_records, ["source", "hdr_block", "hdr_seq"], "left_semi").select(*SPLIT, first_seq.alias("seq"))
    marks = starts.union(continued).select("*", F.lit(None).cast("string").alias("line"), F.lit(True).alias("mark"))
    rows = _with_part(lines).select(*SPLIT, "seq", "line", F.lit(False).alias("mark")).union(marks)

    t = text.drop_trailing_cr("line")
    opens = F.when(F.col("mark"), True).when(t.startswith(P.END_PREFIX), False)
    # The mark of a record comes just before its START line.
    before = Window.partitionBy(*SPLIT).orderBy("seq", F.desc("mark")).rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumn("inside", F.last(opens, ignorenulls=True).over(before)).where("inside and not mark")
    bad_header = t.startswith(P.START_PREFIX) & ~t.rlike(P.HEADER)
    return inside.where(~F.coalesce(bad_header, F.lit(False))).select("source", "block", "seq", "line")


def header_ids(lines: DataFrame) -> DataFrame:
    """Ids of all valid header lines that fit 64 bits, with their position."""
    classified = classify_lines(_with_part(lines))
    return classified.where(F.col("hdr_digits").isNotNull()).select(
        "source", "block", "seq", F.col("hdr_digits").try_cast("bigint").alias("event_id")
    ).where(F.col("event_id").isNotNull())


def validate_records(records: DataFrame) -> DataFrame:
    """Give each pre-framed record its first reject reason, or null when valid.

    Lines split at LF (a CR before LF belongs to the line end). Reasons in
    order: null_text, null_id, bad_header (first line not a valid header),
    truncated (no line starts with the END prefix), too_many_lines (51 or more
    lines before the first END line). Mismatched START and END ids are fine.
    """
    raw = F.col("raw_text")
    first_line = text.drop_trailing_cr(F.substring_index(raw, "\n", 1))
    has_end = raw.rlike(r"(?md)^--- END EVENT")
    before_end = F.regexp_extract(raw, r"(?s)\A(.*?\n)--- END EVENT", 1)
    n_before = F.regexp_count(before_end, F.lit("\n"))
    reason = (
        F.when(raw.isNull(), F.lit(P.REJECT_NULL_TEXT))
        .when(F.col("event_id").isNull(), F.lit(P.REJECT_NULL_ID))
        .when(~first_line.rlike(P.HEADER), F.lit(P.REJECT_BAD_HEADER))
        .when(~has_end, F.lit(P.REJECT_TRUNCATED))
        .when(n_before >= MAX_LINES, F.lit(P.REJECT_TOO_MANY_LINES))
    )
    return records.withColumn("reject_reason", reason)
