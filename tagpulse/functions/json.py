"""JSON text as values whose fields can be read one by one, whatever types the others have."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def json_object(text: Column) -> Column:
    """The JSON object that ``text`` consists of, as a variant; null for anything else.

    The text is parsed as the only element of an array, because the parser
    ignores what follows a complete value.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    kind = F.schema_of_variant(parsed)
    one = kind.startswith("ARRAY<OBJECT") & F.try_variant_get(parsed, "$[1]", "variant").isNull()
    return F.when(one, F.try_variant_get(parsed, "$[0]", "variant"))


def accept_repeated_fields(spark: SparkSession) -> None:
    """Let the last of equally named fields count, as most JSON readers do, instead of refusing the whole object."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
