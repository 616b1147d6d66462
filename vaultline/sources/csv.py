"""CSV parsing of landed log lines: fields, typed columns and refusal reasons.

Lines are parsed with column expressions (a CSV parse, then typed parses), so parsing stays inside whole-stage code
generation and every refused line keeps its raw text and a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions.parse import TIMESTAMP_PATTERN, parse_long, parse_timestamp
from vaultline.functions.text import clean_event, strip_unicode
from vaultline.operators.skew import broadcast_if_small

# Column order of the log's CSV files.
CSV_COLUMNS = ["group_id", "user_id", "user_id_from", "event", "datetime"]
ID_COLUMNS = ["group_id", "user_id", "user_id_from"]
# Text between two double quotes, where commas do not separate fields.
QUOTED = r'"[^"]*+"'
# Refusal reasons, in the order they are tested.
REJECT_REASONS = ("field_count", "null_key", "bad_integer", "bad_timestamp")


# CSV dialect of the landed files: comma separated, double quotes, quotes doubled inside quotes.
CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"'}


def field_count(line: Column) -> Column:
    """Fields of a line: one more than its commas outside quotes; a quote without a partner is a plain character."""
    return F.size(F.split(F.regexp_replace(line, QUOTED, ""), ",", -1))


def is_blank(line: Column) -> Column:
    return strip_unicode(line) == ""


def _text_struct(n: int) -> str:
    return ", ".join(f"c{i} string" for i in range(n))


def field_columns(lines: DataFrame, names=CSV_COLUMNS) -> DataFrame:
    """Add ``_nf`` (field count) and one text column per name, by position, NULL when absent.

    Spark's CSV parser reads the values; the field count comes from a split on
    commas outside quotes, since the parser drops extra fields silently.
    """
    df = lines.withColumn("_nf", field_count(F.col("line")))
    df = df.withColumn("_p", F.from_csv(F.col("line"), _text_struct(len(names)), CSV_OPTIONS))
    return df.withColumns({f"_{n}": F.col("_p")[f"c{i}"] for i, n in enumerate(names)})


def _empty(c: Column) -> Column:
    return c.isNull() | (c == "")


def typed_fields(df: DataFrame) -> DataFrame:
    """Parse the text fields once each: ``<name>_v`` typed values, NULL when empty or invalid."""
    return df.withColumns({
        **{f"_{n}_v": F.when(~_empty(F.col(f"_{n}")), parse_long(F.col(f"_{n}"))) for n in ID_COLUMNS},
        "_datetime_v": F.when(~_empty(F.col("_datetime")), parse_timestamp(F.col("_datetime"))),
    })


def reject_reason(max_fields: int = 5) -> Column:
    """First refusal reason of a typed line, NULL when it is accepted."""
    bad_int = F.lit(False)
    for n in ID_COLUMNS:
        bad_int = bad_int | (~_empty(F.col(f"_{n}")) & F.col(f"_{n}_v").isNull())
    dt = F.col("_datetime")
    return (
        F.when(F.col("_nf") > max_fields, "field_count")
        .when(_empty(F.col("_group_id")) | _empty(F.col("_user_id")), "null_key")
        .when(bad_int, "bad_integer")
        .when(~_empty(dt) & F.col("_datetime_v").isNull(), "bad_timestamp")
    )


def typed_columns(clean: bool = True) -> list[Column]:
    ids = [F.col(f"_{n}_v").alias(n) for n in ID_COLUMNS]
    ev = clean_event(F.col("_event")) if clean else F.col("_event")
    return ids + [ev.alias("event"), F.col("_datetime_v").cast("timestamp_ntz").alias("datetime")]


def data_lines(text_lines: DataFrame) -> DataFrame:
    """Lines after each file's first line, blank lines skipped."""
    return text_lines.where((F.col("line_no") > 1) & ~is_blank(F.col("line")))


def parse_log_lines(text_lines: DataFrame) -> DataFrame:
    """Positional parse of data lines: every line with ``rejected_reason`` (NULL when accepted)."""
    return typed_fields(field_columns(data_lines(text_lines))).withColumn("rejected_reason", reject_reason())


def accepted_rows(parsed: DataFrame, clean: bool = True) -> DataFrame:
    return parsed.where(F.col("rejected_reason").isNull()).select("file_key", "line_no", *typed_columns(clean))


def rejected_rows(parsed: DataFrame, load_id: str) -> DataFrame:
    return parsed.where(F.col("rejected_reason").isNotNull()).select(
        "file_key", "line_no", F.col("line").alias("rejected_data"), "rejected_reason", F.lit(load_id).alias("load_id")
    )


def header_names(text_lines: DataFrame) -> DataFrame:
    """Per file, the column order its first line names, when it names exactly the five log columns.

    Returns ``file_key`` and ``positions``: for each log column, its index in the header.
    """
    names = F.split(strip_unicode(F.regexp_replace("line", "^\ufeff", "")), ",", -1)
    first = text_lines.where(F.col("line_no") == 1).select("file_key", names.alias("_h"))
    expected = F.array(*[F.lit(c) for c in CSV_COLUMNS])
    ok = (F.size("_h") == len(CSV_COLUMNS)) & (F.array_sort("_h") == F.array_sort(expected))
    pos = F.array(*[(F.array_position("_h", F.lit(c)) - 1).cast("int") for c in CSV_COLUMNS])
    return first.where(ok).select("file_key", pos.alias("positions"))


def parse_by_name(text_lines: DataFrame) -> DataFrame:
    """Parse files whose first line names the five columns in any order; fields taken by name."""
    heads = header_names(text_lines)
    df = data_lines(text_lines).join(broadcast_if_small(heads), "file_key")
    df = field_columns(df, [f"f{i}" for i in range(len(CSV_COLUMNS))])
    values = F.array(*[F.col(f"_f{i}") for i in range(len(CSV_COLUMNS))])
    df = df.withColumn("_values", values).withColumns({
        f"_{n}": F.element_at("_values", F.col("positions")[i] + 1) for i, n in enumerate(CSV_COLUMNS)
    })
    return typed_fields(df).withColumn("rejected_reason", reject_reason())


def scrub_timestamp(c: Column) -> Column:
    """Keep only ASCII digits, '-', ':', '.' and white space (stripped); NULL when nothing is left."""
    s = F.regexp_replace(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""), r"(?U)[^0-9\-:.\s]", "")
    return F.when(s != "", s)


SCRUBBED_PATTERN = TIMESTAMP_PATTERN.replace("[ T]", " ")


def parse_scrubbed(c: Column) -> Column:
    return F.when(c.rlike(SCRUBBED_PATTERN), c.try_cast("timestamp_ntz"))


# Layout of timestamps in normalised CSV files: full microsecond precision, no zone.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def write_csv(df: DataFrame, path: str, columns=CSV_COLUMNS) -> None:
    """Normalised CSV: UTF-8, no header, fixed column order, NULL as an empty field."""
    (
        df.select(*columns)
        .write.mode("overwrite")
        .option("header", "false")
        .option("nullValue", "")
        .option("encoding", "UTF-8")
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .csv(path)
    )


def read_csv(spark, path: str, schema: str) -> DataFrame:
    """Read normalised CSV with a declared schema (never inferred); empty fields are NULL."""
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("nullValue", "")
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .csv(path)
    )
