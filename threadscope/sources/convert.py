"""Format conversions between JSON lines, CSV and XML, and JSON-lines export.

Every conversion is one distributed read and one distributed write: each input
file split is converted by its own task and written as its own output file.
Conversions refuse a destination that overlaps their source, so a job can
never replace the files it is reading.

Text survives every round trip exactly, including leading and trailing white
space, line breaks, control characters and non-ASCII text:

* CSV: comma separator, values with a comma, double quote, CR or LF quoted
  with inner quotes doubled, NULL as an empty unquoted field and the empty
  string as ``""``; white-space trimming is switched off both ways.
* XML 1.0: ``&``, ``<`` and ``>`` are escaped, CR and C1 controls are written
  as character references.  Characters that XML 1.0 cannot carry even so (most
  C0 controls, U+FFFE and U+FFFF) are written as in JSON, ``\\u000B`` for a
  vertical tab; a backslash that stands before a ``u`` in the text becomes
  ``\\u005C``, so text that looks like such an escape survives too.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Read-side stand-in for a quoted empty CSV field (""), told apart from an
# unquoted empty field (NULL) and turned back into "" right after parsing.
_EMPTY_MARK = "\u0000\u0001empty\u0001\u0000"

_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

# Characters that XML 1.0 cannot carry even as references.
_XML_FORBIDDEN = [chr(c) for c in [*range(0x00, 0x09), 0x0B, 0x0C, *range(0x0E, 0x20), 0xFFFE, 0xFFFF]]
# Characters that some parsers would read as LF or reject unless referenced.
_XML_REFERENCED = [chr(c) for c in [0x0D, *range(0x7F, 0xA0), 0x2028]]


def check_disjoint(src: str, dst: str) -> None:
    """Raise ``ValueError`` when ``dst`` equals, contains or lies inside ``src``."""
    def norm(p: str) -> str:
        scheme, sep, rest = p.partition("://")
        return scheme + sep + os.path.normpath(rest) if sep else os.path.normpath(os.path.abspath(p))
    a, b = norm(src), norm(dst)
    if a == b or b.startswith(a.rstrip("/") + "/") or a.startswith(b.rstrip("/") + "/"):
        raise ValueError(f"destination {dst!r} overlaps source {src!r}")


def flatten_threads(spark: SparkSession, path: str) -> DataFrame:
    """``(link_id, pos, id, author, body, score)``: one row per element of the
    ``comments`` array of every JSON line, one object per thread; ``pos`` counts
    the elements from 0."""
    comment = "struct<id: string, author: string, body: string, score: bigint>"
    threads = (spark.read.schema(f"link_id string, comments array<{comment}>")
               .option("mode", "FAILFAST").json(path))
    rows = threads.select("link_id", F.posexplode("comments").alias("pos", "c"))
    return rows.select("link_id", F.col("pos").cast("bigint").alias("pos"), "c.*")


def write_jsonl(df: DataFrame, dst: str, fields: list[str] | None = None) -> None:
    """Replace ``dst`` with JSON-lines files of ``fields`` (all by default);
    NULL values are written as JSON ``null``, never omitted."""
    out = df.select(*(fields or df.columns))
    out.write.mode("overwrite").option("ignoreNullFields", "false").json(dst)


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON-lines files read with an explicit schema (no inference pass)."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def _string_schema(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def read_csv(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """CSV files with a header line, every value as text; NULL for an empty
    unquoted field and the empty string for ``""``."""
    df = (spark.read.options(**_CSV_OPTIONS).option("multiLine", "true")
          .option("emptyValue", _EMPTY_MARK).option("mode", "FAILFAST")
          .option("enforceSchema", "false")
          .schema(_string_schema(names)).csv(path))
    return df.select(*[F.when(F.col(n) == _EMPTY_MARK, F.lit("")).otherwise(F.col(n)).alias(n)
                       for n in names])


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line of the CSV files under ``path``."""
    first = spark.read.option("lineSep", "\n").text(path).first()
    if first is None:
        raise ValueError(f"no CSV header under {path!r}")
    return [n.strip('"') for n in first["value"].rstrip("\r").split(",")]


def write_csv(df: DataFrame, dst: str) -> None:
    """Replace ``dst`` with CSV files, one header line each."""
    (df.select(*[F.col(c).cast("string") for c in df.columns])
       .write.mode("overwrite").options(**_CSV_OPTIONS)
       .option("emptyValue", '""').option("quoteAll", "false").csv(dst))


def csv_to_jsonl(spark: SparkSession, src: str, dst: str,
                 names: list[str] | None = None) -> DataFrame:
    """Convert CSV files with a header into JSON lines, all values as text.
    Returns the written JSON read back."""
    check_disjoint(src, dst)
    names = names or csv_header(spark, src)
    write_jsonl(read_csv(spark, src, names), dst)
    return read_jsonl(spark, dst, _string_schema(names)).select(*names)


def jsonl_to_csv(spark: SparkSession, src: str, dst: str, names: list[str]) -> DataFrame:
    """Convert JSON-lines files into CSV with a header line; values are kept
    as text.  Returns the written CSV read back."""
    check_disjoint(src, dst)
    write_csv(read_jsonl(spark, src, _string_schema(names)), dst)
    return read_csv(spark, dst, names)


def read_xml(spark: SparkSession, path: str, row_tag: str, schema: T.StructType,
             escaped: bool = False) -> DataFrame:
    """XML files read with ``row_tag`` as the record element; attributes and
    child elements become columns (attributes without a prefix) and text is
    kept exactly, surrounding white space included.  ``escaped`` undoes the
    escapes of :func:`write_xml`."""
    rows = (spark.read.format("xml").option("rowTag", row_tag)
            .option("attributePrefix", "").option("valueTag", "content")
            .option("ignoreSurroundingSpaces", "false").option("mode", "FAILFAST")
            .schema(schema).load(path))
    if not escaped:
        return rows
    return rows.select(*[_unescaped(F.col(f.name)).alias(f.name) if f.dataType == T.StringType() else f.name
                         for f in schema.fields])


def xml_to_jsonl(spark: SparkSession, src: str, dst: str, row_tag: str,
                 schema: T.StructType, escaped: bool = False) -> DataFrame:
    """Convert XML files of repeated ``row_tag`` elements into JSON lines,
    one object per record; ``escaped`` is for files of :func:`write_xml`.
    Returns the written JSON read back."""
    check_disjoint(src, dst)
    write_jsonl(read_xml(spark, src, row_tag, schema, escaped), dst)
    return read_jsonl(spark, dst, schema)


def _any_of(chars: list[str]) -> str:
    return "[" + "".join(f"\\x{{{ord(ch):X}}}" for ch in chars) + "]"


def _replaced(text: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _escape(ch: str) -> str:
    return f"\\u{ord(ch):04X}"


def _xml_text(text: Column) -> Column:
    """XML 1.0 character data for a string column."""
    s = _replaced(text, [("\\u", _escape("\\") + "u"), ("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")])
    rare = ([(ch, _escape(ch)) for ch in _XML_FORBIDDEN]
            + [(ch, f"&#x{ord(ch):X};") for ch in _XML_REFERENCED])
    return F.when(s.rlike(_any_of(_XML_FORBIDDEN + _XML_REFERENCED)), _replaced(s, rare)).otherwise(s)


def _unescaped(text: Column) -> Column:
    # The backslash comes last: what it yields is text, not an escape.
    return F.when(text.contains("\\u"), _replaced(text, [(_escape(ch), ch) for ch in [*_XML_FORBIDDEN, "\\"]])
                  ).otherwise(text)


def xml_records(df: DataFrame, row_tag: str, attributes: tuple[str, ...] = ()) -> DataFrame:
    """``value``: each row as one ``row_tag`` element, the ``attributes``
    columns as attributes and every other column as a child element (NULL
    columns are left out)."""
    attrs = [F.when(F.col(c).isNotNull(),
                    F.concat(F.lit(f' {c}="'),
                             # A parser reads a plain tab or LF in an attribute as a space.
                             _replaced(_xml_text(F.col(c).cast("string")),
                                       [('"', "&quot;"), ("\t", "&#x9;"), ("\n", "&#xA;")]),
                             F.lit('"')))
             .otherwise(F.lit("")) for c in attributes]
    children = [F.when(F.col(c).isNotNull(),
                       F.concat(F.lit(f"<{c}>"), _xml_text(F.col(c).cast("string")), F.lit(f"</{c}>")))
                .otherwise(F.lit("")) for c in df.columns if c not in attributes]
    return df.select(F.concat(F.lit(f"<{row_tag}"), *attrs, F.lit(">"), *children,
                              F.lit(f"</{row_tag}>")).alias("value"))


def write_xml(df: DataFrame, dst: str, row_tag: str, root_tag: str,
              attributes: tuple[str, ...] = ()) -> None:
    """Replace ``dst`` with well-formed XML 1.0 files, one per partition, each a
    ``root_tag`` element holding one ``row_tag`` element per row.

    Records are built by Spark expressions; only the lines around them are added
    by a step that passes Arrow batches through.
    """
    def wrap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line = lambda text: pa.RecordBatch.from_arrays([pa.array([text])], ["value"])
        yield line(f'<?xml version="1.0" encoding="UTF-8"?>\n<{root_tag}>')
        yield from batches
        yield line(f"</{root_tag}>")

    files = xml_records(df, row_tag, attributes).mapInArrow(wrap, "value string")
    files.write.mode("overwrite").option("lineSep", "\n").text(dst)


def jsonl_to_xml(spark: SparkSession, src: str, dst: str, row_tag: str,
                 schema: T.StructType, root_tag: str | None = None) -> DataFrame:
    """Convert JSON-lines files into XML with one ``row_tag`` element per
    object.  Returns the written XML read back."""
    check_disjoint(src, dst)
    write_xml(read_jsonl(spark, src, schema), dst, row_tag, root_tag or f"{row_tag}s")
    return read_xml(spark, dst, row_tag, schema, escaped=True).select(*schema.fieldNames())
