"""Deliveries landed as lines of JSON, checked against the feed's schema.

Spark's own JSON reader turns numbers into strings and keeps what it can of a
broken line.  Here a line counts only if it is one JSON object whose values have
the types of their columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions import strip_whitespace
from revlens.schema import FEED

TIME = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def _field(json: Column, field: T.StructField) -> tuple[Column, Column]:
    """A column's value in a parsed line, and whether what the line has there fits the column."""
    path = f"$.line.{field.name}"
    kind = F.coalesce(F.schema_of_variant(F.try_variant_get(json, path, "variant")), F.lit("VOID"))
    if isinstance(field.dataType, T.IntegerType):
        value = F.try_variant_get(json, path, "int")
        fits = (kind == "BIGINT") & value.isNotNull()
    else:
        value = F.try_variant_get(json, path, "string")
        fits = kind == "STRING"
        if isinstance(field.dataType, T.TimestampNTZType):
            text, value = value, value.try_cast("timestamp_ntz")
            fits = fits & text.rlike(TIME) & value.isNotNull()
    return value.alias(field.name), (kind == "VOID") | fits


def is_blank(line: str = "line") -> Column:
    """Whether a line is null or white space only."""
    return F.coalesce(strip_whitespace(line), F.lit("")) == ""


def parse_feed_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """The feed's columns of each line, and ``status``: good, blank or bad.

    Missing keys and JSON nulls are null, other keys are ignored.  Lines of white
    space, and null ones, are blank.  Lines that are cut off, hold anything but one
    object, name a key twice, or have a value that doesn't fit its column are bad.
    Columns other than the feed's are kept.  Drop blank lines before, by
    :func:`is_blank`: Spark moves a filter on ``status`` in front of the parser, and
    then parses a line again for each column.
    """
    text = F.col(line)
    # Only a single value makes both of these valid JSON.
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    json = F.try_parse_json(F.concat(F.lit('{"line":'), text, F.lit("}")))
    parsed = lines.withColumn("_json", F.when(alone, json))
    values, fits = zip(*[_field(F.col("_json"), f) for f in FEED.fields])
    good = F.schema_of_variant(F.try_variant_get("_json", "$.line", "variant")).startswith("OBJECT")
    for fit in fits:
        good = good & fit
    status = (F.when(is_blank(line), "blank")
              .when(good, "good").otherwise("bad"))
    return parsed.select("*", *values, status.alias("status")).drop("_json")
