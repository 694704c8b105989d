"""Reading a ``;``-separated sales file with a header.

Spark's reader would leave a numeric column that holds ``NA`` as text, so
every column is read as text, the missing-value tokens become null and the
columns are cast with ``try_cast`` to the types of the schema (given, or
the sales schema by default).  Text values are kept exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rareclass.sources.export_lines import FIELDS, INTEGER_FIELDS, NULL_TOKENS, DOUBLE_FIELDS


def default_schema() -> StructType:
    cols = []
    for f in FIELDS:
        t = INTEGER_FIELDS.get(f) or ("double" if f in DOUBLE_FIELDS else "string")
        cols.append(f"{f} {t}")
    return StructType.fromDDL(", ".join(cols))


def read_dataset(spark: SparkSession, path: str, schema: StructType | None = None, sep: str = ";") -> DataFrame:
    """``<path>`` (a file or folder of files) typed by ``schema``."""
    schema = schema or default_schema()
    raw = spark.read.option("header", True).option("sep", sep).option("inferSchema", False).csv(path)
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        c = F.when(c.isin(NULL_TOKENS), F.lit(None)).otherwise(c)
        cols.append(c.try_cast(field.dataType).alias(field.name) if field.dataType.simpleString() != "string"
                    else c.alias(field.name))
    return raw.select(*cols)
