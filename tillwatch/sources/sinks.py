"""Writing CSV extracts and temporary tables, and the shared work folder.

Extracts are
comma-separated folders of part files with a header line, written so that every
value reads back unchanged: shop codes keep their zeros, text with commas or
quotes is double-quoted, NULL is an empty field, timestamps are written as
'YYYY-MM-DD HH:MM:SS' and doubles in plain decimal notation at full precision.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_OWN_FOLDER = "tillwatch"


def shared_folder(spark: SparkSession) -> str:
    """A folder every executor can reach, taken from ``spark.checkpoint.dir``.

    On a local master without the setting, a fresh temporary folder is used and
    set as the checkpoint folder. On a cluster the setting is required, since a
    machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="tillwatch-")
    if not sc.getCheckpointDir():
        # DataFrame.checkpoint() writes under the context's folder: keep both in step.
        sc.setCheckpointDir(path)
    return path


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder, unique to this application and call."""
    app = spark.sparkContext.applicationId
    return os.path.join(shared_folder(spark), _OWN_FOLDER, app, f"{name}-{uuid.uuid4().hex[:12]}")


def checkpoint_table(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` in the shared folder and read it back, cutting its lineage."""
    return temporary_table(df, name)[0]


def temporary_table(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """As ``checkpoint_table``, with the new folder's path for ``remove_folders`` once it is used up."""
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def remove_folders(spark: SparkSession, written: list[str]) -> None:
    """Remove folders that ``temporary_table`` wrote in this run."""
    for path in written:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def plain_double_text(c: F.Column) -> F.Column:
    """A double as text in plain decimal notation that parses back to the same double.

    Java's shortest round-trip text is kept when it has no exponent. Otherwise
    its digits (at most 17 significant) are written out through an exact
    decimal: 30 places from 1e-13 up to 1e7, 10 places from 1e7 up to 1e28,
    with trailing zeros dropped. Smaller and larger magnitudes keep the
    exponent form, which no fixed number of places could hold exactly.
    """
    text = c.cast("string")

    def through(decimal_type: str) -> F.Column:
        digits = text.cast(decimal_type).cast("string")
        return F.regexp_replace(F.regexp_replace(digits, "0+$", ""), r"\.$", ".0")

    size = F.abs(c)
    return (
        F.when(~text.contains("E"), text)
        .when(size < F.lit(1e-13), text)
        .when(size < F.lit(1e7), through("decimal(38,30)"))
        .when(size < F.lit(1e28), through("decimal(38,10)"))
        .otherwise(text)
    )


def _csv_ready(df: DataFrame) -> DataFrame:
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        kind = field.dataType
        if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        elif isinstance(kind, (T.DoubleType, T.FloatType)):
            c = plain_double_text(c.cast("double"))
        elif isinstance(kind, T.BooleanType):
            c = F.when(c, "true").when(~c, "false")
        elif not isinstance(kind, T.StringType):
            c = c.cast("string")
        cols.append(c.alias(field.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write ``df`` as a headered CSV folder at ``path``, replacing it; return its row count."""
    written = Observation()
    out = _csv_ready(df).observe(written, F.count(F.lit(1)).alias("rows"))
    if single_file:
        out = out.repartition(1)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )
    return written.get["rows"]


def read_csv_extract(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an extract written by ``export_csv`` back with its original types."""
    text = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]))
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampNTZType):
            c = F.to_timestamp_ntz(c, F.lit("yyyy-MM-dd HH:mm:ss"))
        elif isinstance(f.dataType, T.BooleanType):
            c = F.lower(c) == "true"
        else:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return text.select(*cols)
