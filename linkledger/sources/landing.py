"""Raw landed files, given as a table of lines (file_name, line_no, line).

Two ways in, with the same parsers:

* :func:`parse_csv_lines` / :func:`parse_json_files` parse straight from the
  lines table. A CSV record is one line, so CSV parsing needs no grouping; a
  JSON file is one array document, so its lines are gathered per file (a file
  is the unit the format allows).
* :func:`materialise` writes every landed file back out as a real file (one
  folder per file name), and :func:`read_landed_csv` / :func:`read_landed_json`
  read such a landing zone as they would in production.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkledger.config import ship_by_value
from linkledger.schemas import ARTICLES

# Fields of a landed record, bound by position (CSV) or by key (JSON).
RECORD = ARTICLES
# Landed files are trials or articles by the start of their base name.
TRIAL_FILE = r"(^|/)clinical_trials_[^/]*$"
ARTICLE_FILE = r"(^|/)pubmed_[^/]*$"
# A line holding only characters up to U+0020 carries no record.
_EMPTY_LINE = r"^[\x00-\x20]*$"
# One field after its comma: plain text and quoted parts, the last of which may
# lack its closing quote. Possessive, so long fields need no backtracking.
_CSV_FIELD = r',((?:[^,"]++|"[^"]*+(?:"|\z))*+)'
# A line ends at a line feed only; a carriage return belongs to its line.
LINES = {"lineSep": "\n"}


def is_blank(col: str) -> F.Column:
    return F.col(col).rlike(_EMPTY_LINE)


def csv_records(line_col: str = "line") -> F.Column:
    """Parse one CSV line into the four fields: commas split outside double
    quotes, one pair of enclosing quotes is removed and the text inside kept as
    it is, empty fields are null, missing trailing fields are null and extra
    fields are dropped."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col(line_col)), F.lit(_CSV_FIELD), F.lit(1))
    quoted = lambda x: (F.length(x) > 1) & x.startswith('"') & x.endswith('"')
    bare = F.transform(fields, lambda x: F.nullif(
        F.when(quoted(x), F.substring(x, F.lit(2), F.length(x) - 2)).otherwise(x), F.lit("")))
    return F.struct(*[F.get(bare, i).alias(name) for i, name in enumerate(RECORD.names)])


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Records of the ``.csv`` files: (file_name, line_no, id, title, date,
    journal). The first line of a file is its header; blank lines are skipped;
    a record broken over two lines gives two partial records."""
    body = (lines.where(F.col("file_name").endswith(".csv") & (F.col("line_no") > 1)
                        & ~is_blank("line")))
    return body.select("file_name", "line_no", csv_records().alias("r")).select(
        "file_name", "line_no", "r.*")


def json_documents(lines: DataFrame) -> DataFrame:
    """One row per ``.json`` file: (file_name, text) with lines in order."""
    per_file = (lines.where(F.col("file_name").endswith(".json"))
                .groupBy("file_name")
                .agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("l")))
    return per_file.select("file_name",
                           F.array_join(F.col("l.line"), "\n").alias("text"))


class _Number(str):
    """A JSON number as written."""


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _field_text(value) -> str | None:
    if value is None:
        return None
    if not isinstance(value, str):
        value = json.dumps(value, ensure_ascii=False)
    # An escaped half of a surrogate pair is no character.
    return value.encode("utf-8", "replace").decode("utf-8")


def decode_records(text: str | None) -> list[dict] | None:
    """The records of one JSON document, or None unless it is one array of
    objects in strict JSON. Numbers keep their text; a nested value gives its
    JSON text, in which numbers stand as strings."""
    try:
        found = json.loads(text or "", parse_int=_Number, parse_float=_Number,
                           parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return None
    if not isinstance(found, list) or not all(isinstance(x, dict) for x in found):
        return None
    return [{name: _field_text(x.get(name)) for name in RECORD.names} for x in found]


def parse_json_documents(docs: DataFrame) -> DataFrame:
    """Parse (file_name, text) documents holding one array of objects.

    Returns (file_name, records) where records is null for a document that
    is not valid as a whole. Spark's own JSON parser accepts text after the
    array and rewrites numbers, so Python's strict one decodes each batch.
    """
    ship_by_value(__name__)
    kind = pa.list_(pa.struct([(name, pa.string()) for name in RECORD.names]))

    @F.arrow_udf(f"array<struct<{', '.join(f'{name}: string' for name in RECORD.names)}>>")
    def records(texts: pa.Array) -> pa.Array:
        return pa.array([decode_records(t) for t in texts.to_pylist()], kind)

    return docs.select("file_name", records("text").alias("records"))


def json_records(parsed: DataFrame) -> DataFrame:
    """(file_name, position, id, title, date, journal), position 1-based."""
    return (parsed.where(F.col("records").isNotNull())
            .select("file_name", F.posexplode("records").alias("pos", "r"))
            .select("file_name", (F.col("pos") + 1).cast("long").alias("position"), "r.*"))


def file_kind(col: str = "file_name") -> F.Column:
    """'trial', 'article' or null from a landed file's name or path."""
    return (F.when(F.col(col).rlike(TRIAL_FILE), "trial")
            .when(F.col(col).rlike(ARTICLE_FILE), "article"))


def invalid_files(parsed: DataFrame) -> DataFrame:
    """Names of the documents that could not be parsed."""
    return parsed.where(F.col("records").isNull()).select("file_name")


def parse_json_files(lines: DataFrame) -> DataFrame:
    return json_records(parse_json_documents(json_documents(lines)))


# --- real files -----------------------------------------------------------------

def materialise(lines: DataFrame, root: str) -> None:
    """Write each landed file under ``root/file_name=<name>/`` as one text
    file holding its lines in order (replacing earlier output)."""
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "line")
     .write.mode("overwrite").partitionBy("file_name").text(root))


def _landed_text(spark: SparkSession, root: str, **options) -> DataFrame:
    """The text of a landing zone; one without any file has no ``file_name`` yet."""
    text = spark.read.text(root, **options)
    return text if "file_name" in text.columns else text.withColumn("file_name", F.lit(None).cast("string"))


def without_header(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file, blank or not: (file_name, line).

    ``lines`` must come straight from Spark's text reader, which gives a task whole
    splits of files in order: its columns are ``value``, ``file_name`` and the
    reader's ``_metadata``. The first line is the first of the split at 0.
    """
    ship_by_value(__name__)

    def body(batches):
        header_of = None
        for batch in batches:
            paths, starts = batch.column("path").to_pylist(), batch.column("start").to_pylist()
            keep = []
            for path, start in zip(paths, starts):
                keep.append(start > 0 or path == header_of)
                header_of = path if start == 0 else header_of
            yield batch.select(["file_name", "line"]).filter(pa.array(keep, pa.bool_()))

    return (lines.select("file_name", F.col("value").alias("line"), F.col("_metadata.file_path").alias("path"),
                         F.col("_metadata.file_block_start").alias("start"))
            .mapInArrow(body, "file_name string, line string"))


def read_landed_csv(spark: SparkSession, root: str) -> DataFrame:
    """Records of every landed CSV file, without its header: (file_name, id,
    title, date, journal)."""
    files = _landed_text(spark, root, **LINES).where(F.col("file_name").endswith(".csv"))
    lines = without_header(files).where(~is_blank("line"))
    return lines.select("file_name", csv_records().alias("r")).select("file_name", "r.*")


def read_landed_json(spark: SparkSession, root: str) -> DataFrame:
    """Every landed JSON file as one document: (file_name, records), with
    null records for an invalid file."""
    docs = (_landed_text(spark, root, wholetext=True)
            .where(F.col("file_name").endswith(".json"))
            .select("file_name", F.col("value").alias("text")))
    return parse_json_documents(docs)
