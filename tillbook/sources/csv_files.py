"""Read CSV files as documents: bounded-size text chunks that each start with the file's header.

A small export is a single document. Large or compressed files are read line by line, grouped into
pages, and split at record boundaries, including when quoted fields contain newlines.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.csv_text import (
    ends_inside_quotes,
    first_record,
    strip_bom,
)
from tillbook.operators.frames import union_all
from tillbook.operators.joins import lookup
from tillbook.scratch import materialize
from tillbook.session import get_setting

PAGE_LINES = 10_000

# Compressed files are always paginated, since file size does not indicate uncompressed size.
_COMPRESSED = r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"
_PAGE_KEYS = ["source_file", "block", "page"]


def read_documents(
    spark: SparkSession, locations: str | Sequence[str], page_lines: int = PAGE_LINES
) -> DataFrame:
    """Recursively read the files in ``locations`` as ``(source_file, content)`` rows."""
    locations = [locations] if isinstance(locations, str) else locations
    paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location) for location in locations]
    reader = spark.read.option("recursiveFileLookup", True)
    source_file = F.col("_metadata.file_path").alias("source_file")
    is_large = F.col("_metadata.file_size") > get_setting(spark, "wholeFileBytes")
    is_paged = is_large | F.col("_metadata.file_name").rlike(_COMPRESSED)

    # Unlike the text source, binaryFile only opens a file if its content is selected.
    binary_files = reader.load(paths, "binaryFile")
    document_dfs = [
        binary_files.filter(~is_paged).select(
            source_file, F.col("content").cast("string")
        ),
        _build_empty_documents(binary_files),
    ]
    if binary_files.filter(is_paged).rdd.getNumPartitions():
        lines = reader.text(paths, lineSep="\n").filter(is_paged)
        numbered_lines = lines.select(
            source_file,
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("line_no"),
            F.concat("value", F.lit("\n")).alias("text"),
        )
        document_dfs.append(
            _split_at_record_boundaries(_paginate_lines(numbered_lines, page_lines))
        )
    return union_all(document_dfs)


def _build_empty_documents(files: DataFrame) -> DataFrame:
    """Return empty documents for zero-byte files, which Spark lists but never scans."""
    listed_files = pa.table({"source_file": pa.array(files.inputFiles(), pa.string())})
    scanned_files = files.select(F.col("_metadata.file_path").alias("source_file"))
    return (
        files.sparkSession.createDataFrame(listed_files)
        .select(
            F.regexp_replace("source_file", r"^(\w+):///", "$1:/").alias("source_file")
        )
        .join(scanned_files, "source_file", "left_anti")
        .withColumn("content", F.lit(""))
    )


def _concat_ordered_text(*sort_columns: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*sort_columns, "text")))["text"], ""
    )


def _paginate_lines(lines: DataFrame, page_lines: int) -> DataFrame:
    """Group lines into pages.

    ``overhang`` is the length of the prefix that would complete the previous page's last record
    if that page ended inside quotes.
    """
    page = F.floor(F.col("line_no") / page_lines).alias("page")
    pages = lines.groupBy("source_file", "block", page).agg(
        _concat_ordered_text("line_no").alias("text")
    )
    continuation_length = F.length(first_record(F.concat(F.lit('"'), "text"))) - 1
    return materialize(pages.withColumn("overhang", continuation_length))


def _resolve_page_quote_states(pages: DataFrame) -> DataFrame:
    """Find whether each page ``continues`` a quoted field, and its last record group (``run``).

    Each page's end state is computed for both start states, outside and inside quotes. If they
    match, the end state is known; otherwise the page preserves or toggles its start state. Only
    these flags, one row per page, pass through the per-file window.
    """
    text = F.col("text")
    if_outside = F.col("if_outside")
    if_inside = F.col("if_inside")
    file_window = Window.partitionBy("source_file")
    running_window = file_window.orderBy("block", "page")
    known_state = F.when(
        if_outside == if_inside, if_outside.cast("int") + F.col("flips")
    )
    last_known_state = F.coalesce(
        F.last(known_state, ignorenulls=True).over(running_window), F.lit(0)
    )
    in_quotes_at_eof = F.max_by("ends_inside", F.struct("block", "page")).over(
        file_window
    )
    return (
        pages.select(
            *_PAGE_KEYS,
            ends_inside_quotes(text, starts_inside=False).alias("if_outside"),
            ends_inside_quotes(text, starts_inside=True).alias("if_inside"),
            (F.col("overhang") < F.length(text)).alias("closes"),
        )
        .withColumn("flips", F.count_if(if_outside & ~if_inside).over(running_window))
        .withColumn("ends_inside", (last_known_state + F.col("flips")) % 2 == 1)
        .withColumn("continues", F.lag("ends_inside", 1, False).over(running_window))
        .withColumn("starts_run", ~F.col("continues") | F.col("closes"))
        .withColumn("run", F.count_if("starts_run").over(running_window))
        .withColumn(
            "never_closed",
            in_quotes_at_eof & (F.col("run") == F.max("run").over(file_window)),
        )
        .select(*_PAGE_KEYS, "continues", "starts_run", "run", "never_closed")
    )


def _split_at_record_boundaries(pages: DataFrame) -> DataFrame:
    """Split each page at its first record boundary and append the prefix to the previous ``run``.

    This limits a run to one page plus one record. If a file ends inside quotes, its trailing
    pages are not merged: each becomes a document with a single record that has an unclosed quote.
    """
    text = F.col("text")
    run = F.col("run")
    starts_run = F.col("starts_run")
    position = F.struct("block", "page")
    offset = F.when(F.col("continues"), F.col("overhang")).otherwise(0)
    in_unclosed_tail = F.col("never_closed") & ~starts_run
    prefix = F.when(in_unclosed_tail, F.concat(F.lit('"'), text)).otherwise(
        F.left(text, offset)
    )
    fragments = F.stack(
        F.lit(2), run - starts_run.cast("int"), prefix, run, F.substr(text, offset + 1)
    )
    chunks = (
        lookup(pages, _resolve_page_quote_states(pages), _PAGE_KEYS)
        .select(
            *_PAGE_KEYS,
            F.when(in_unclosed_tail, position).alias("tail_page"),
            fragments.alias("run", "text"),
        )
        .filter(text != "")
        .groupBy("source_file", "run", "tail_page")
        .agg(
            F.min(position).alias("place"),
            _concat_ordered_text("block", "page").alias("text"),
        )
    )
    header = first_record(strip_bom(text)).alias("header")
    headers = (
        pages.select("source_file", position.alias("place"), header)
        .filter(F.col("header").isNotNull())
        .groupBy("source_file")
        .agg(
            F.min("place").alias("header_place"),
            F.min_by("header", "place").alias("header"),
        )
    )
    needs_header = F.col("place") > F.col("header_place")
    content = F.concat_ws("\n", F.when(needs_header, F.col("header")), text).alias(
        "content"
    )
    # Drop blank pages before the header, but keep one document for an entirely blank file.
    is_blank = ~strip_bom(text).rlike(r"[^\r\n]")
    return (
        lookup(chunks, headers, ["source_file"], "left")
        .filter(~is_blank | (F.col("header").isNull() & (run == 1)))
        .select("source_file", content)
    )
