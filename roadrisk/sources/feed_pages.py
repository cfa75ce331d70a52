"""Landing of raw feed pages: JSON array bodies to one raw report row per object.

Pages that do not parse as a JSON array of objects are quarantined with
their id and a reason instead of failing the job. Rows are numbered in
landing order, (page_id, array position), from a small per-page count table
whose running sum gives each page's first number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadrisk.sources.tables import LOCATION, RAW_STRING_FIELDS

# Report objects as they appear in page bodies. Coordinates may be numbers
# or strings; reading them as strings keeps numbers as written.
REPORT_OBJECT = T.StructType(
    [T.StructField(c, LOCATION if c == "location" else T.StringType())
     for c in ["traffic_report_id", "published_date", "issue_reported", "location", "latitude", "longitude",
               "address", "traffic_report_status", "traffic_report_status_date_time", "agency"]])

LANDED_COLUMNS = ["ingest_seq", "page_id", "position", *[c for c in REPORT_OBJECT.fieldNames()]]


# A bare number given for a coordinate; inside a string value its quotes would be escaped.
_COORDINATE_NUMBER = r'("(?:latitude|longitude)"\s*:\s*)(-?[0-9][0-9.eE+-]*)'


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``reports`` (parsed array, null when the body is not a JSON array of objects) and ``reason``.

    The body is parsed inside brackets of its own, so anything after its array shows as a second element
    or as invalid JSON. Coordinate numbers are quoted first, which keeps their text as written.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))
    one_value = whole.isNotNull() & F.try_variant_get(whole, "$[0]", "variant").isNotNull() & F.try_variant_get(
        whole, "$[1]", "variant").isNull()
    elements = F.try_variant_get(whole, "$[0]", "array<variant>")
    all_objects = F.forall(elements, lambda e: F.coalesce(F.schema_of_variant(e).startswith("OBJECT"), F.lit(False)))
    reason = (F.when(~F.coalesce(one_value, F.lit(False)), "body is not valid JSON")
              .when(elements.isNull() | ~F.schema_of_variant(F.try_variant_get(whole, "$[0]", "variant")).startswith("ARRAY"),
                    "body is not a JSON array")
              .when(~all_objects, "array elements are not report objects"))
    quoted = F.regexp_replace("body", _COORDINATE_NUMBER, '$1"$2"')
    parsed = F.from_json(quoted, T.ArrayType(REPORT_OBJECT), {"mode": "PERMISSIVE"})
    return (pages.select("page_id", "body", reason.alias("reason"))
            .select("page_id", F.when(F.col("reason").isNull(), parsed).alias("reports"), "reason"))


def quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("page_id", "reason")


def explode_reports(parsed: DataFrame, first_seq: int = 0, block: int = 4096) -> DataFrame:
    """One row per report object of the valid pages, numbered by (page_id, position) from ``first_seq``."""
    valid = parsed.where(F.col("reason").isNull())
    sizes = valid.select("page_id", F.size("reports").alias("_n"), F.floor(F.col("page_id") / block).alias("_b"))
    # Running offsets in two levels: per block of page ids (a table `block` times smaller than the page
    # table, ordered in one task), then per page within its block (one window partition per block).
    before = Window.unboundedPreceding
    blocks = sizes.groupBy("_b").agg(F.sum("_n").alias("_bn"))
    blocks = blocks.withColumn("_boff", F.coalesce(F.sum("_bn").over(Window.orderBy("_b").rowsBetween(before, -1)),
                                                   F.lit(0)))
    within = F.coalesce(F.sum("_n").over(Window.partitionBy("_b").orderBy("page_id").rowsBetween(before, -1)),
                        F.lit(0))
    offsets = sizes.withColumn("_in", within).join(blocks.select("_b", "_boff"), "_b").select(
        "page_id", (F.col("_boff") + F.col("_in")).alias("_offset"))
    rows = valid.select("page_id", F.posexplode("reports").alias("position", "r"))
    out = rows.join(offsets, "page_id")
    return out.select((F.col("_offset") + F.col("position") + F.lit(first_seq)).cast("bigint").alias("ingest_seq"),
                      "page_id", F.col("position").cast("int").alias("position"), "r.*")


def land_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw report rows and the quarantine of bad pages."""
    parsed = parse_pages(pages)
    return explode_reports(parsed).select(*LANDED_COLUMNS), quarantine(parsed)
