"""Reading store files that arrive as CSV text, one physical line per table row.

A store file is its lines joined by newline in ``line_no`` order: a header
line, then RFC 4180 records (comma delimiter, quoted fields may hold commas,
doubled quotes and newlines). The text is never assembled per file. Instead:

1. A line continues a record when an odd number of quotes precedes it in its
   file. That is a prefix sum of per-line quote parity. It is computed in
   fixed-size chunks of lines: one small aggregate per chunk, a prefix over
   the chunks of a file, and a running sum inside each chunk. A file of any
   size is therefore spread over many tasks.
2. Lines that open and close a record on their own (nearly all) pass through
   untouched. Only the lines of multi-line records are grouped, per record.
3. Every record is parsed once into fields by position; each column is then
   taken from its place in the header of the record's own file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.names import HeaderClashError, snake_case_col
from strata.schema import DATA_COLUMNS

# Lines per chunk of the quote-parity prefix sum. It bounds the rows one
# window partition holds, whatever the size of a file.
CHUNK_LINES = 1 << 16

# Dialect of the store files as Spark CSV options: RFC 4180 quoting with
# doubled quotes, values kept exactly (no trimming). An empty unquoted field
# is NULL and a quoted empty field is the empty string: the NULL marker is a
# character that text fields never hold, so only unquoted empties map to it.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0000",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def _quote_count(line: Column) -> Column:
    return F.length(line) - F.length(F.regexp_replace(line, '"', ""))


def physical_lines(feed_lines: DataFrame) -> DataFrame:
    """``(delivery_id, line_no, line)`` with a carriage return before the line end dropped."""
    return feed_lines.select(
        "delivery_id",
        "line_no",
        F.regexp_replace("line", "\r\\z", "").alias("line"),
    )


def headers(feed_lines: DataFrame) -> DataFrame:
    """One row per file: ``delivery_id``, raw header ``fields`` and normalized ``names``."""
    first = physical_lines(feed_lines.where(F.col("line_no") == 1))
    fields = F.split(F.col("line"), ",", -1)
    return first.select("delivery_id", fields.alias("fields"), F.transform(fields, snake_case_col).alias("names"))


def header_fields(feed_lines: DataFrame) -> DataFrame:
    """One row per header field of every store file, with its normalized name."""
    return headers(feed_lines).select(
        "delivery_id",
        F.posexplode("fields").alias("pos", "raw_name"),
    ).select(
        "delivery_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        snake_case_col("raw_name").alias("column_name"),
    )


def header_clashes(feed_lines: DataFrame) -> DataFrame:
    """Header names that collide or vanish after normalization, per file.

    One row per ``(delivery_id, column_name)`` where the name is empty or comes
    from more than one header field; ``raw_names`` lists those fields in
    position order. Any row means that file cannot be loaded.
    """
    fields = header_fields(feed_lines)
    grouped = fields.groupBy("delivery_id", "column_name").agg(
        F.count("*").alias("n"),
        F.sort_array(F.collect_list(F.struct("position", "raw_name"))).alias("fields"),
    )
    return grouped.where((F.col("n") > 1) | (F.col("column_name") == "")).select(
        "delivery_id",
        "column_name",
        F.transform("fields", lambda f: f["raw_name"]).alias("raw_names"),
    )


def records(feed_lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Logical CSV records: ``delivery_id``, ``line_no`` of the first line, the ``names`` of the file's header, ``text``.

    The header record (line 1) is included; an empty record (such as the
    trailing empty line of a file) is not. A file with a quote that is never
    closed raises, because its records cannot be told apart.
    """
    upto = (
        Window.partitionBy("delivery_id", "chunk")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    lines = physical_lines(feed_lines).withColumns(
        {"chunk": F.floor((F.col("line_no") - 1) / F.lit(chunk_lines)), "q": _quote_count(F.col("line")) % 2}
    )
    # Parity of the quotes before a line in its chunk. The line starts a record if the earlier chunks have the same.
    lines = lines.withColumn("before", (F.sum("q").over(upto) - F.col("q")) % 2)
    lines = lines.withColumns(
        {f"start_{p}": F.max(F.when(F.col("before") == p, F.col("line_no"))).over(upto) for p in (0, 1)}
    )

    def start() -> Column:
        return F.when(F.col("carry") == 0, F.col("start_0")).otherwise(F.col("start_1"))

    # One row per chunk: what the earlier chunks of the file hand on to it.
    of_file = Window.partitionBy("delivery_id")
    earlier = of_file.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    unclosed = F.raise_error(F.concat(F.lit("a quote is never closed in delivery "), F.col("delivery_id").cast("string")))
    chunks = lines.groupBy("delivery_id", "chunk").agg(*[F.sum("q").alias("q"), *[F.max(c).alias(c) for c in ("start_0", "start_1")]])
    chunks = chunks.withColumns({"carry": F.coalesce(F.sum("q").over(earlier), F.lit(0)) % 2, "quotes": F.sum("q").over(of_file)})
    chunks = chunks.withColumn("carry", F.when(F.col("quotes") % 2 == 1, unclosed).otherwise(F.col("carry")))
    chunks = chunks.withColumn("carried_start", F.max(start()).over(earlier))
    chunks = chunks.join(headers(feed_lines), "delivery_id").select("delivery_id", "chunk", "carry", "carried_start", "names")

    # A chunk stands for many lines, so the chunks go to the lines and no line moves again.
    marked = lines.join(F.broadcast(chunks), ["delivery_id", "chunk"])
    whole = (F.col("before") == F.col("carry")) & (F.col("q") == 0)
    single = marked.where(whole).select("delivery_id", "line_no", "names", F.col("line").alias("text"))
    multi = marked.where(~whole).groupBy("delivery_id", F.coalesce(start(), "carried_start").alias("line_no")).agg(
        F.first("names").alias("names"),
        F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("parts"),
    ).select(
        "delivery_id",
        "line_no",
        "names",
        F.array_join(F.transform("parts", lambda p: p["line"]), "\n").alias("text"),
    )
    return single.unionByName(multi).where(F.col("text") != "")


def field_count(text) -> Column:
    """Number of fields of a CSV record: commas outside quoted sections, plus one."""
    col = F.col(text) if isinstance(text, str) else text
    return F.size(F.split(F.regexp_replace(col, '"[^"]*"', ""), ",", -1))


def layouts(feed_lines: DataFrame) -> list[list[str]]:
    """Distinct header layouts as lists of normalized names.

    The list is bounded by the number of distinct header lines, not by rows.
    Names that collide or vanish after normalization raise ``HeaderClashError``
    with the headers and a file that has them: its columns cannot be told apart.
    """
    example = F.min(F.struct("delivery_id", "fields")).alias("example")
    found = headers(feed_lines).groupBy("names").agg(example).collect()
    for names, (delivery_id, fields) in found:
        clashing = [f for f, n in zip(fields, names) if not n or names.count(n) > 1]
        if clashing:
            raise HeaderClashError(f"delivery {delivery_id}: headers {clashing!r} have an empty name or share one")
    return sorted(names for names, _ in found)


def read_store_files(feed_lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Every record of every store file, all values as text, layouts combined by name.

    Columns a layout lacks are NULL for its rows, and so are the last columns
    of a record with too few fields. An empty unquoted field is NULL; values
    keep their spaces. ``delivery_id`` and the record's first ``line_no`` are kept.
    """
    found = layouts(feed_lines)
    if not found:  # no file has a header, so there are no records to parse
        return feed_lines.where("false").select(*[F.lit(None).cast("string").alias(c) for c in DATA_COLUMNS], "delivery_id", "line_no")
    columns = dict.fromkeys(name for names in found for name in names)
    width = max(map(len, found))
    # Missing fields are made up for, so that shorter layouts parse as whole records.
    text = F.concat("text", F.repeat(F.lit(","), width - F.size("names")))
    row = F.from_csv(text, ", ".join(f"f{i} STRING" for i in range(width)), CSV_OPTIONS)
    parsed = records(feed_lines, chunk_lines).where(F.col("line_no") > 1).select("delivery_id", "line_no", "names", row.alias("row"))
    fields = parsed.select("delivery_id", "line_no", "names", F.array(*[F.col(f"row.f{i}") for i in range(width)]).alias("fields"))
    place = {c: F.array_position("names", c).cast("int") - 1 for c in columns}
    return fields.select(*[F.get("fields", place[c]).alias(c) for c in columns], "delivery_id", "line_no")


def short_records(feed_lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Records whose field count differs from their file's header field count."""
    recs = records(feed_lines, chunk_lines).where(F.col("line_no") > 1)
    return (
        recs.select("delivery_id", "line_no", field_count("text").alias("fields"), F.size("names").alias("expected"))
        .where(F.col("fields") != F.col("expected"))
        .select(
            "delivery_id",
            F.col("line_no").cast("int").alias("line_no"),
            F.col("fields").cast("int").alias("fields"),
            F.col("expected").cast("int").alias("expected"),
        )
    )
