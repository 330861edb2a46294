"""Standard-quoting CSV over shard lines: quoted fields may span lines.

A field that starts with a double quote runs to the next single double quote
(``""`` inside it is one quote, backslash is ordinary) and may hold line
breaks, so a record can span several physical lines.  Whether a line starts
inside an open quote depends on every earlier line of its shard; that
sequential dependency is resolved with window aggregates instead of a scan:

* each line's effect on the "inside a quote" state is computed for both
  possible entry states with two regular expressions;
* an effect is either constant (the line decides the state) or keeps or flips
  it, so the entry state of a line is the value of the last deciding line
  before it, flipped once per flipping line in between;
* lines are cut into chunks of line numbers, each chunk is summarised by the
  same rule, and a small per-chunk table carries the state across chunks, so a
  huge shard is not one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_LINES = 100_000

_CONTENT = r'(?:[^"]|"")*+'
_FIELD = rf'(?:"{_CONTENT}"[^,]*+|[^",][^,]*+|)'
# From a field start: some complete fields, then a quoted field left open.
_OPEN_FROM_OUT = rf'^(?:{_FIELD},)*+"{_CONTENT}\z'
# From inside a quote: still open at the end, or closed and reopened later.
_OPEN_FROM_IN = rf'^{_CONTENT}\z|^{_CONTENT}"[^,]*+,(?:{_FIELD},)*+"{_CONTENT}\z'

BLANK = r"^[\x00-\x20]*$"

# Some well-formed fields, then a quoted field whose closing quote is followed
# by something other than a comma or the record end.
MALFORMED_RECORD = rf'(?s)^(?:(?:"{_CONTENT}"(?=,|\z)|[^",][^,]*+|),)*+"{_CONTENT}"[^,]'


def _entry_states(lines: DataFrame, chunk_lines: int) -> DataFrame:
    """Add ``starts_in_quote`` to ``(shard, line_no, line)``."""
    d = lines.select(
        "shard", "line_no", "line",
        F.col("line").rlike(_OPEN_FROM_OUT).alias("t_out"),
        F.col("line").rlike(_OPEN_FROM_IN).alias("t_in"),
        F.floor((F.col("line_no") - 1) / chunk_lines).alias("chunk"))
    d = (d.withColumn("decides", F.col("t_out") == F.col("t_in"))
         .withColumn("flips", (F.col("t_out") & ~F.col("t_in")).cast("int")))
    w = Window.partitionBy("shard", "chunk").orderBy("line_no")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    d = (d.withColumn("flips_before", F.coalesce(F.sum("flips").over(before), F.lit(0)))
         .withColumn("last_decider", F.last(F.when(F.col("decides"), F.struct(
             (F.col("flips_before") + F.col("flips")).alias("at"), F.col("t_out").alias("v"))), True).over(before)))
    # Chunk summary: its last deciding line (value, flips before it) and its flips.
    summary = d.groupBy("shard", "chunk").agg(
        F.max(F.when(F.col("decides"), F.struct("line_no", F.col("t_out").alias("v"), "flips_before"))).alias("dec"),
        F.sum("flips").alias("flips_total"))
    summary = summary.select(
        "shard", "chunk", "flips_total", F.col("dec").isNotNull().alias("c_decides"),
        F.col("dec.v").alias("c_v"), (F.col("flips_total") - F.col("dec.flips_before")).alias("c_flips_after"))
    wc = Window.partitionBy("shard").orderBy("chunk")
    cb = wc.rowsBetween(Window.unboundedPreceding, -1)
    summary = (summary.withColumn("c_flip_flag", (F.col("flips_total") % 2).cast("int"))
               .withColumn("cum_before", F.coalesce(F.sum("c_flip_flag").over(cb), F.lit(0)))
               .withColumn("c_last", F.last(F.when(F.col("c_decides"), F.struct(
                   (F.col("cum_before") + F.col("c_flip_flag")).alias("at"),
                   ((F.col("c_v").cast("int") + F.col("c_flips_after")) % 2 == 1).alias("v"))), True).over(cb)))
    chunk_entry = summary.select(
        "shard", "chunk",
        _xor(F.coalesce(F.col("c_last.v"), F.lit(False)),
             F.col("cum_before") - F.coalesce(F.col("c_last.at"), F.lit(0))).alias("chunk_entry"))
    d = d.join(chunk_entry, ["shard", "chunk"])
    inside = F.when(F.col("last_decider").isNotNull(),
                    _xor(F.col("last_decider.v"), F.col("flips_before") - F.col("last_decider.at"))) \
        .otherwise(_xor(F.col("chunk_entry"), F.col("flips_before")))
    return d.select("shard", "line_no", "line", "chunk", inside.alias("starts_in_quote"))


def _xor(state: Column, flips: Column) -> Column:
    return state != (F.pmod(flips, F.lit(2)) == 1)


def _record_starts(d: DataFrame) -> DataFrame:
    """Add ``record_line``: line_no of the record each line belongs to (NULL for skipped blanks)."""
    starts = ~F.col("starts_in_quote") & ~F.col("line").rlike(BLANK)
    d = d.withColumn("is_start", starts)
    w = Window.partitionBy("shard", "chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("start_in_chunk", F.last(F.when(F.col("is_start"), F.col("line_no")), True).over(w))
    last_per_chunk = d.groupBy("shard", "chunk").agg(F.max(F.when(F.col("is_start"), F.col("line_no"))).alias("ls"))
    cb = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_per_chunk.select("shard", "chunk", F.max("ls").over(cb).alias("carried"))
    d = d.join(carried, ["shard", "chunk"], "left")
    record = F.when(F.col("is_start"), F.col("line_no")).when(
        F.col("starts_in_quote"), F.coalesce("start_in_chunk", "carried"))
    return d.select("shard", "line_no", "line", record.alias("record_line"))


def _unquote(s: Column) -> Column:
    return F.regexp_replace(s, '""', '"')


def _field(rec: Column):
    """(value, malformed, raw token) of the first field of ``rec``."""
    closed = rf'(?s)^"({_CONTENT})"(?=,|\z)'
    bad = rf'(?s)^"{_CONTENT}"[^,]'
    unclosed = rf'(?s)^"({_CONTENT})\z'
    raw = rf'(?s)^("{_CONTENT}"[^,]*+|"{_CONTENT}\z|[^,]*+)'
    value = (F.when(rec.rlike(closed), _unquote(F.regexp_extract(rec, closed, 1)))
             .when(rec.rlike(bad), F.regexp_extract(rec, raw, 1))
             .when(rec.rlike(unclosed), _unquote(F.regexp_extract(rec, unclosed, 1)))
             .otherwise(F.nullif(F.regexp_extract(rec, raw, 1), F.lit(""))))
    return value, rec.rlike(bad), F.regexp_extract(rec, raw, 1)


def parse_csv_multiline(csv_lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """``(shard, line_no, doc_id, text)``: one row per record, keyed by its first line."""
    states = _entry_states(csv_lines.select("shard", "line_no", "line"), chunk_lines)
    lines = _record_starts(states).where(F.col("record_line").isNotNull())
    records = (lines.groupBy("shard", "record_line")
               .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"))
               .select("shard", F.col("record_line").alias("line_no"),
                       F.array_join(F.transform("parts", lambda p: p["line"]), "\n").alias("_rec")))
    v1, _, tok1 = _field(F.col("_rec"))
    records = records.select("shard", "line_no", "_rec", v1.alias("doc_id"), tok1.alias("_tok"),
                             F.col("_rec").rlike(MALFORMED_RECORD).alias("_bad"))
    rest1 = F.when(F.expr("substring(_rec, length(_tok) + 1, 1)") == ",",
                   F.expr("substring(_rec, length(_tok) + 2)"))
    v2, _, _ = _field(rest1)
    text = F.when(F.col("_bad"), F.lit(None).cast("string")).otherwise(v2)
    return records.select("shard", "line_no", "doc_id", text.alias("text"))
