"""Order export CSV files: ISO-8859-1 text with a header line, read with file and line number.

Spark's CSV reader does not report where a row came from, and the export's line numbers are
part of each row's identity. The files are therefore read as lines of raw bytes, which Spark
splits into blocks like any text file, so one large file is still read by many tasks. Each
line's number is its position within its block plus the number of lines of the file's
earlier blocks: one small aggregate per block (file, block start, line count) gives those
offsets, and a broadcast join (behind a check of the block count) hands them back to the
lines. Both steps read one stored copy of the lines, because Spark may cut the files into other
blocks when it reads them again, and a line without an offset is an error, never dropped. The header line of each file decides which
cell holds which field, so files may order their columns differently or carry extra ones; a
file without a required header fails the scan. Cells are then split by ``from_csv`` with
double quotes as quote and escape, so quoted commas and doubled quotes survive. Empty cells and
cells missing from short lines are null.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake import schema
from orderlake.lake import shared_root
from orderlake.operators.exports import MissingHeaderError

ENCODING = "ISO-8859-1"
_ROW_BITS = (1 << 33) - 1

# Up to this many file blocks, the per-block line offsets are broadcast to the lines. A row is a
# path and a few numbers, some 200 bytes, so this keeps the broadcast at tens of MB.
MAX_BROADCAST_BLOCKS = 200_000


def numbered_lines(raw_lines: DataFrame) -> tuple[DataFrame, list[str]]:
    """Number the lines read by the text source and find each file's header.

    ``raw_lines`` carries ``value``, ``_path`` and ``_block`` (file path and block start).
    Returns ``(source_file, line_no, text, _header)`` rows and the distinct header texts.
    The marked lines and the per-block table (one row per block, with the file's header taken
    from its first block) are written to the shared checkpoint folder. Lines carry their header
    by its number among the distinct ones.
    """
    shared_root(raw_lines.sparkSession)
    marked = raw_lines.select(
        F.col("_path"),
        F.col("_block"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS))).alias("_row"),
        F.spark_partition_id().alias("_task"),
        F.col("value"),
    ).checkpoint()
    blocks = marked.groupBy("_path", "_block", "_task").agg(
        F.min("_row").alias("_first"),
        F.count(F.lit(1)).alias("_lines"),
        F.min_by(F.col("value"), F.col("_row")).alias("_head"),
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    whole_file = Window.partitionBy("_path")
    offsets = blocks.select(
        "_path",
        "_block",
        "_task",
        "_first",
        F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"),
        _latin1(F.max(F.when(F.col("_block") == 0, F.col("_head"))).over(whole_file)).alias("_header"),
    ).checkpoint()
    small = offsets.limit(MAX_BROADCAST_BLOCKS + 1).count() <= MAX_BROADCAST_BLOCKS
    headers = [r[0] for r in offsets.select("_header").distinct().collect()]
    texts = F.array(*map(F.lit, headers)).cast("array<string>")
    slim = offsets.withColumn("_header", F.array_position(texts, F.col("_header")).cast("int"))
    joined = marked.join(F.broadcast(slim) if small else slim, ["_path", "_block", "_task"], "left")
    placed = F.coalesce("_before", F.raise_error(F.lit("an export line has no file block")).cast("long"))
    lines = joined.select(
        F.element_at(F.split(F.col("_path"), "/"), -1).alias("source_file"),
        (placed + F.col("_row") - F.col("_first") + F.lit(1)).cast("long").alias("line_no"),
        _latin1(F.col("value")).alias("text"),
        F.get(texts, F.col("_header") - 1).alias("_header"),
    )
    return lines, headers


def _latin1(text_bytes: F.Column) -> F.Column:
    return F.decode(text_bytes.cast("binary"), ENCODING)


def read_raw_lines(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Lines of the CSV files under ``path`` with their file path and block start."""
    return (
        spark.read.format("text")
        .option("pathGlobFilter", glob)
        .load(path)
        .select("value", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"))
    )


def _split_header(text: str) -> list[str]:
    return next(csv.reader(io.StringIO(text)))


def header_layouts(headers: list[str], fields: list[str]) -> dict[str, dict[str, int]]:
    """For each distinct header line, the cell position of every required field."""
    layouts: dict[str, dict[str, int]] = {}
    for text in headers:
        positions: dict[str, int] = {}
        for i, header in enumerate(_split_header(text or "")):
            field = schema.field_for_header(header)
            if field in fields and field not in positions:
                positions[field] = i
        missing = [f for f in fields if f not in positions]
        if missing:
            raise MissingHeaderError(f"export file lacks required headers for: {', '.join(missing)}")
        layouts[text] = positions
    return layouts


def parse_lines(lines: DataFrame, layouts: dict[str, dict[str, int]], fields: list[str]) -> DataFrame:
    """Split numbered data lines into text cells named by field, using each file's header."""
    width = max((max(p.values()) + 1 for p in layouts.values()), default=len(fields))
    cell_schema = ", ".join(f"c{i} STRING" for i in range(width))
    data = lines.filter(F.col("line_no") > 1)
    cells = data.select(
        "source_file",
        "line_no",
        "_header",
        F.from_csv(F.col("text"), cell_schema, {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}).alias("_c"),
    )

    def pick(field: str):
        expr = None
        for text, positions in layouts.items():
            cell = F.col("_c")[f"c{positions[field]}"]
            expr = F.when(F.col("_header") == text, cell) if expr is None else expr.when(F.col("_header") == text, cell)
        return F.when(expr == F.lit(""), F.lit(None).cast("string")).otherwise(expr).alias(field)

    return cells.select("source_file", "line_no", *[pick(f) for f in fields])


def scan_export_files(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Every data line of the export CSV files: file name, line number and 53 text cells."""
    lines, headers = numbered_lines(read_raw_lines(spark, path, glob))
    fields = schema.EXPORT_NAMES
    return parse_lines(lines, header_layouts(headers, fields), fields)


def scan_export_batch(batch: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """The same scan over one micro-batch of a text file stream (with ``_path`` and ``_block``)."""
    lines, headers = numbered_lines(batch)
    wanted = fields or schema.EXPORT_NAMES
    return parse_lines(lines, header_layouts(headers, wanted), wanted)


def read_export_lines_stream(spark: SparkSession, folder: str, glob: str = "*.csv", max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw lines of export files dropped into ``folder``; each file is read once."""
    reader = spark.readStream.format("text").option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(
        "value", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block")
    )
