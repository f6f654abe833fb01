"""Reading CSV whose quoted fields hold line breaks, with each file shared among many tasks.

Spark's ``multiLine`` reader gives a whole file to one task, since a line break may or may not
end a record. Here files are read as lines, in blocks. Each line tells whether it ends inside
quotes, both for a start outside and for a start inside of them; chained over each piece of
lines and then over the pieces of each file, this settles where records start. Lines of one
record are joined, and ``from_csv`` parses each record as the ``multiLine`` reader does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.session import fresh_work_path

# Reader options that leave the rules for where records end as they are handled here.
KNOWN_OPTIONS = {"header", "multiline", "sep", "delimiter", "quote", "escape", "nullvalue", "emptyvalue"}
# Lines of a block are chained in pieces of 2 to this power.
PIECE_BITS = 16


def _marks(options: dict[str, str]) -> list[str]:
    """The quote, escape and separator characters that the reader options give."""
    given = {k.lower(): str(v) for k, v in options.items()}
    return [given.get("quote", '"'), given.get("escape", "\\"), given.get("sep", given.get("delimiter", ","))]


def can_share(options: dict[str, str]) -> bool:
    """Whether files with these reader options have line breaks in fields and can be cut into records here."""
    given = {k.lower(): str(v).lower() for k, v in options.items()}
    return (set(given) <= KNOWN_OPTIONS and given.get("header") == given.get("multiline") == "true"
            and all(len(mark) == 1 for mark in _marks(options)))


def ends_quoted(line: str, options: dict[str, str]) -> tuple[Column, Column]:
    """Whether a line ends inside quotes, if it starts outside and if it starts inside of them."""
    quote, escape, sep = (rf"\x{{{ord(mark):x}}}" for mark in _marks(options))
    inside = (rf"(?:[^{quote}]++|{quote}{quote})*+" if quote == escape else
              rf"(?:[^{quote}{escape}]++|{escape}(?:[\s\S]|\z)|{quote}++(?={escape}))*+")
    # Text after a closing quote belongs to the field, up to the next separator.
    field = rf"(?:{quote}{inside}{quote}[^{sep}]*+|[^{quote}{sep}][^{sep}]*+|)"
    opened = rf"(?:{field}{sep})*+{quote}{inside}\z"
    return (F.col(line).rlike(rf"\A{opened}"),
            F.col(line).rlike(rf"\A{inside}(?:\z|{quote}[^{sep}]*+{sep}{opened})"))


def line_separator(spark: SparkSession, path: str) -> str | None:
    """The first line break in the files, which the others are taken to be like; None without any line."""
    first = spark.read.text(path, lineSep="\n").first()
    if first is None:
        return None
    before, found, after = first[0].partition("\r")
    return "\n" if not found else "\r" if after else "\r\n"


def _chained(rows: DataFrame, before: Window) -> DataFrame:
    """Adds ``from_outside`` and ``from_inside``: whether each row starts inside quotes, for both possible
    starts of its window, given in ``outside`` and ``inside`` how every row would end.

    A row sets the state, keeps it or turns it over, so the last row that sets it counts and the turns since.
    """
    turn = (F.col("outside") & ~F.col("inside")).cast("long")
    rows = rows.withColumn("turned", F.coalesce(F.sum(turn).over(before), F.lit(0)) % 2 == 1)
    was_set = F.when(F.col("outside") == F.col("inside"), F.col("outside") != F.col("turned"))
    rows = rows.withColumn("was_set", F.last(was_set, ignorenulls=True).over(before))
    return (rows.withColumn("from_outside", F.coalesce("was_set", F.lit(False)) != F.col("turned"))
            .withColumn("from_inside", F.coalesce("was_set", F.lit(True)) != F.col("turned"))
            .drop("turned", "was_set"))


def marked_lines(spark: SparkSession, path: str, options: dict[str, str], separator: str) -> DataFrame:
    """Every line with its piece of a file, how it starts and ends, and the line its record starts with.

    What depends on how the piece starts is there twice, for a start outside and inside of quotes.
    """
    outside, inside = ends_quoted("value", options)
    lines = (spark.read.text(path, lineSep=separator)
             .select("value", F.xxhash64("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))
             .withColumn("piece", F.shiftright("line", PIECE_BITS))
             .withColumn("outside", outside).withColumn("inside", inside))
    in_piece = Window.partitionBy("file", "block", "piece").orderBy("line")
    lines = _chained(lines, in_piece.rowsBetween(Window.unboundedPreceding, -1))
    for start in ("outside", "inside"):
        begins = F.when(~F.col(f"from_{start}"), F.col("line"))
        lines = lines.withColumn(f"record_{start}", F.max(begins).over(
            in_piece.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    work_path = fresh_work_path(spark, "csv-lines")
    lines.write.parquet(work_path)
    return spark.read.schema(lines.schema).parquet(work_path)


def piece_starts(lines: DataFrame) -> DataFrame:
    """Per piece whether it starts inside quotes, the record it starts in, and its file's header line."""
    def end(start: str) -> Column:
        return F.max_by(F.when(F.col(f"from_{start}"), F.col("inside")).otherwise(F.col("outside")), "line")

    pieces = lines.groupBy("file", "block", "piece").agg(
        end("outside").alias("outside"), end("inside").alias("inside"),
        F.max("record_outside").alias("record_outside"), F.max("record_inside").alias("record_inside"),
        F.min(F.when(F.col("value") != "", F.col("line"))).alias("first"))
    in_file = Window.partitionBy("file").orderBy("block", "piece")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    last = F.when(F.col("from_outside"), F.col("record_inside")).otherwise(F.col("record_outside"))
    return _chained(pieces, before).select(
        "file", "block", "piece", F.col("from_outside").alias("quoted"),
        F.last(last, ignorenulls=True).over(before).alias("open_record"),
        F.first("first", ignorenulls=True).over(
            in_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("header"))


def records(spark: SparkSession, path: str, options: dict[str, str], separator: str) -> DataFrame:
    """Every record of the files except headers and empty lines, as one string column ``record``."""
    lines = marked_lines(spark, path, options, separator)
    placed = lines.join(F.broadcast(piece_starts(lines)), ["file", "block", "piece"]).select(
        "value", "block", "line", "outside", "header",
        F.when(F.col("quoted"), F.col("from_inside")).otherwise(F.col("from_outside")).alias("continues"),
        F.coalesce(F.when(F.col("quoted"), F.col("record_inside")).otherwise(F.col("record_outside")),
                   "open_record").alias("start")).filter("start <> header")
    whole = ~F.col("continues") & ~F.col("outside")
    joined = placed.filter(~whole).groupBy("start").agg(
        F.sort_array(F.collect_list(F.struct("block", "line", "value"))).alias("lines"))
    return (placed.filter(whole & (F.col("value") != "")).select(F.col("value").alias("record"))
            .union(joined.select(F.array_join("lines.value", separator))))


def read_csv_records(spark: SparkSession, path: str, options: dict[str, str]) -> DataFrame:
    """The files' rows as Spark's CSV reader returns them, every column a string.

    With ``multiLine`` and no option beyond ``KNOWN_OPTIONS``, large files are shared among tasks.
    """
    whole_files = spark.read.options(**options).csv(path)
    separator = line_separator(spark, path) if can_share(options) else None
    if separator is None or not whole_files.columns:
        return whole_files
    row = F.from_csv("record", whole_files.schema.toDDL(), {**options, "header": "false"})
    return records(spark, path, options, separator).select(row.alias("row")).select("row.*")
