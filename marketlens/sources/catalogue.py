"""Reading, validating and numbering the listings catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.config import MEASURES
from marketlens.session import cut_lineage

# Columns every catalogue must have, with the type each must be readable as.
REQUIRED_COLUMNS: dict[str, T.DataType] = {
    "listing_id": T.LongType(),
    "brand": T.StringType(),
    "model": T.StringType(),
    "price": T.DoubleType(),
    "km_driven": T.DoubleType(),
    "age": T.DoubleType(),
    "location": T.StringType(),
    "cluster": T.IntegerType(),
}

# The full schema of the catalogue as the apps store it.
CATALOGUE_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.LongType(), False),
        T.StructField("brand", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("km_driven", T.DoubleType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("location", T.StringType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("vehicle_type_display", T.StringType()),
        T.StructField("engine_capacity_num", T.IntegerType()),
        T.StructField("origin_num", T.IntegerType()),
        T.StructField("description", T.StringType()),
        T.StructField("description_norm", T.StringType()),
        T.StructField("xe_chinh_chu", T.IntegerType()),
        T.StructField("has_warranty", T.BooleanType()),
        T.StructField("seller_id", T.LongType(), False),
        T.StructField("posted_at", T.TimestampType(), False),
    ]
)

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMERIC = _INTEGRAL + (T.FloatType, T.DoubleType, T.DecimalType)


def _readable_as(actual: T.DataType, wanted: T.DataType) -> bool:
    """Whether a column of type ``actual`` converts to ``wanted`` without loss."""
    if type(actual) is type(wanted):
        return True
    if isinstance(wanted, T.LongType):
        return isinstance(actual, (T.ByteType, T.ShortType, T.IntegerType))
    if isinstance(wanted, T.IntegerType):
        return isinstance(actual, (T.ByteType, T.ShortType))
    if isinstance(wanted, T.DoubleType):
        return isinstance(actual, _NUMERIC)
    return False


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL so that counts, means and ranges skip it."""
    return F.when(~F.isnan(c), c)


def validate_catalogue(df: DataFrame) -> DataFrame:
    """Check the required columns, cast them to their types, null out NaN measures.

    Raises ``ValueError`` naming the first missing or unreadable column.
    Optional columns pass through unchanged; no row is dropped.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    for name, wanted in REQUIRED_COLUMNS.items():
        if name not in fields:
            raise ValueError(f"listings: required column '{name}' is missing")
        if not _readable_as(fields[name], wanted):
            raise ValueError(
                f"listings: column '{name}' has type {fields[name].simpleString()}, "
                f"not readable as {wanted.simpleString()}"
            )
    out = []
    for name in df.columns:
        c = F.col(name)
        if name in REQUIRED_COLUMNS:
            c = c.cast(REQUIRED_COLUMNS[name])
            if name in MEASURES:
                c = nan_to_null(c)
        out.append(c.alias(name))
    return df.select(*out)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_listings(spark: SparkSession, path: str) -> DataFrame:
    """Read a listings Parquet table and validate it (see ``validate_catalogue``)."""
    return validate_catalogue(spark.read.parquet(path))


def read_catalogue_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read listings delivered as CSV files with a header, using the catalogue schema.

    Fields may be quoted with double quotes (a quote inside is doubled) and
    may span lines.  A record that does not fit the schema fails the job
    (``FAILFAST``) instead of being silently nulled, and so does a header whose
    names or their order differ from the schema.  CSV cannot tell an empty
    string from a missing value; both come back null.
    """
    df = (
        spark.read.schema(CATALOGUE_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return validate_catalogue(df)


def write_catalogue_csv(df: DataFrame, path: str, rows_per_file: int = 50_000) -> None:
    """Write listings as CSV files readable by ``read_catalogue_csv``.

    Fields may span lines, so one task has to read a whole file; ``rows_per_file`` bounds it.
    """
    (
        df.write.mode("overwrite")
        .option("maxRecordsPerFile", rows_per_file)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(path)
    )


def number_rows(df: DataFrame, order_by: list[str], id_col: str = "listing_id",
                out_col: str = "row_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """Dense zero-based row numbers in a total order, without a single-task window.

    The rows are range-partitioned and sorted by ``order_by`` (which must end
    in a unique key so the order is total), tagged with
    ``monotonically_increasing_id`` (partition index and offset inside the
    partition) and checkpointed, so the tags cannot change on recomputation.
    A table of per-partition counts, one row per partition, gives each
    partition its starting number.  ``keep`` names columns of ``order_by`` to
    return as well.
    """
    tagged = cut_lineage(
        df.select(id_col, *[c for c in order_by if c != id_col])
        .orderBy(*order_by)
        .withColumn("_tag", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_tag", 33))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_start"),
    ).fillna(0, ["_start"])
    return tagged.join(F.broadcast(offsets), "_part").select(
        id_col,
        *keep,
        (F.col("_start") + F.col("_tag").bitwiseAND(F.lit((1 << 33) - 1))).alias(out_col),
    )
