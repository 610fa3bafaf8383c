"""Headed, comma-separated landing files.

Files follow RFC 4180 quoting: a field holding a comma, a quote or a line break is quoted
and inner quotes are doubled. A null is an empty unquoted field and an empty string is a
quoted empty field (``""``), so the two survive a round trip apart. Timestamps are written
to the microsecond.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Marks a null while parsing: never equal to a parsed token, so an empty quoted field
# stays an empty string and only an empty unquoted field becomes null.
_NULL_MARK = "\u0000"

WRITE_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
}

READ_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": _NULL_MARK,
    "emptyValue": "",
}


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None, **options) -> DataFrame:
    """Read headed CSV files.

    With a ``schema`` nothing is inferred and values are parsed to the declared types;
    without one, types are inferred from the data (a second pass over the files). Extra
    ``options`` override the defaults (``mode``, ...). Times may have a space or ``T`` before the
    hour and up to six decimals. Files without line breaks inside quotes are read by many tasks
    with ``multiLine=False``; otherwise a file is one task.
    """
    opts = {**READ_OPTIONS, **options}
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "error", **options) -> None:
    """Write headed CSV files that :func:`csv_scan` reads back unchanged."""
    df.write.options(**{**WRITE_OPTIONS, **options}).mode(mode).csv(path)


def malformed_rows(spark: SparkSession, path: str | list[str], schema: T.StructType,
                   one_line: Sequence[str] = (), **options) -> DataFrame:
    """Records of CSV files that do not fit ``schema``, with the file and a reason.

    Reasons: ``bad_quoting`` (an odd number of quote characters), ``ragged_row`` (a field
    count other than the schema's) and ``unparseable_value`` (a value that does not read
    as its column's type). With quoted line breaks allowed, an unclosed quote runs to the
    end of its file and is reported as one record. If a later line has a quote too, the lines
    between can read as one sound record; ``one_line`` names columns that never hold a line
    break, such as ids, by which such records are found (``merged_lines``).
    """
    full = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    opts = {**READ_OPTIONS, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, **options}
    rows = spark.read.options(**opts).schema(full).csv(path).withColumn("source_file", F.input_file_name())
    # Every field is kept (as ``parsed``): the CSV reader only parses the columns a query
    # uses, so a value can only be found unparseable if its column is selected.
    parsed = F.struct(*schema.fieldNames())
    merged = F.lit(False)
    for name in one_line:
        merged = merged | F.coalesce(F.col(name).cast("string").contains("\n"), F.lit(False))
    record = F.coalesce(CORRUPT, F.to_csv(parsed, {"escape": '"'}))
    bad = rows.where(F.col(CORRUPT).isNotNull() | merged).select(
        "source_file", record.alias("record"), parsed.alias("parsed"), (F.col(CORRUPT).isNull()).alias("merged"))
    quotes = F.length("record") - F.length(F.regexp_replace("record", '"', ""))
    unquoted = F.regexp_replace("record", r'"[^"]*"', "")
    fields = F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1
    reason = (F.when(F.col("merged"), "merged_lines")
              .when(quotes % 2 == 1, "bad_quoting")
              .when(fields != len(schema.fields), "ragged_row")
              .otherwise("unparseable_value"))
    return bad.select("source_file", "record", reason.alias("reason"), fields.alias("n_fields"), "parsed")


def _marked(line: Column) -> Column:
    """The line with a mark for every quoted stretch; doubled quotes give several marks in a row."""
    return F.regexp_replace(F.regexp_replace(line, "\u0001", " "), '"[^"]*"', "\u0001")


def bad_quoting(line: Column) -> Column:
    """Whether a quote is left open, or quotes don't enclose a whole field."""
    return _marked(line).rlike('"|[^,\u0001]\u0001|\u0001[^,\u0001]')


def split_line(line: Column) -> Column:
    """The fields of one record as texts; an empty field is null, a quoted empty one is empty text.

    For lines without :func:`bad_quoting`. Commas inside quotes are set aside while the line is split.
    """
    safe = F.replace(line, F.lit("\u0001"), F.lit("\u0001a"))
    inside = lambda x, i: F.when(i % 2 == 1, F.replace(x, F.lit(","), F.lit("\u0001b"))).otherwise(x)
    fields = F.split(F.array_join(F.transform(F.split(safe, '"', -1), inside), '"'), ",", -1)

    def value(field: Column) -> Column:
        inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        text = F.when(field.startswith('"'), inner).when(field != "", field)
        return F.replace(F.replace(text, F.lit("\u0001b"), F.lit(",")), F.lit("\u0001a"), F.lit("\u0001"))

    return F.transform(fields, value)


def malformed_lines(lines: DataFrame, schema: T.StructType, line_col: str = "line") -> DataFrame:
    """Lines of CSV files that are no sound record of ``schema``, with a ``reason``.

    For files whose records never span lines: every line is judged on its own, so an unclosed
    quote spoils its own line only and never merges records. Reasons, first that holds:
    ``repeated_header``, ``bad_quoting`` (a quote left open or inside an unquoted field),
    ``ragged_row`` (a field count other than the schema's) and ``unparseable_value``. Blank
    lines and a carriage return at the end are sound. Other columns are kept.
    """
    line = F.rtrim(F.col(line_col), F.lit("\r"))
    marked = _marked(line)
    fields = F.length(marked) - F.length(F.replace(marked, F.lit(","), F.lit(""))) + 1
    full = T.StructType([*schema.fields, T.StructField(CORRUPT, T.StringType())])
    options = {k: str(v) for k, v in READ_OPTIONS.items() if k not in ("header", "multiLine", "nullValue", "emptyValue")}
    parsed = F.from_csv(line, F.lit(full.toDDL()), {**options, "columnNameOfCorruptRecord": CORRUPT})
    reason = (F.when(F.trim(line) == "", None)
              .when(line == ",".join(schema.fieldNames()), "repeated_header")
              .when(bad_quoting(line), "bad_quoting")
              .when(fields != len(schema.fields), "ragged_row")
              .when(parsed[CORRUPT].isNotNull(), "unparseable_value"))
    return lines.withColumn("reason", reason).where("reason is not null")
