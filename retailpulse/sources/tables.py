"""Readers for the stored tables and landed feeds, always with a declared schema.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of part files).
Callers pass the root; nothing here names a fixed location.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailpulse import schemas
from retailpulse.functions.text import strip_ws


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored relation by name, read as Parquet with its declared schema.

    Projections and filters applied later are pushed into the Parquet scan.
    """
    return spark.read.schema(schemas.BY_NAME[name]).parquet(table_path(root, name))


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A stored relation at an explicit path, with the declared schema of table `name`."""
    return spark.read.schema(schemas.BY_NAME[name]).parquet(path)


def read_jdbc(spark: SparkSession, url: str, table: str, name: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """A stored relation read from a SQL database over JDBC, cast to its declared schema.

    Give a numeric partition column with bounds to read in parallel slices.
    """
    r = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    if partition_column:
        r = (r.option("partitionColumn", partition_column).option("lowerBound", lower)
              .option("upperBound", upper).option("numPartitions", num_partitions))
    df = r.load()
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.BY_NAME[name].fields])


def symbol_universe(symbols: DataFrame) -> DataFrame:
    """Distinct listed ticker symbols used for matching.

    Outer white space is removed and null or empty symbols dropped; case is kept,
    so 'abc' and 'ABC' are different symbols.  Other listing columns are ignored.
    """
    s = strip_ws(F.col("Symbol"))
    return (symbols.select(s.alias("symbol"))
            .where(F.col("symbol").isNotNull() & (F.col("symbol") != ""))
            .distinct())


def read_symbol_listing_csv(spark: SparkSession, path: str) -> DataFrame:
    """Ticker listing files (CSV with a header, one or many files in a folder)."""
    return (spark.read.option("header", True).schema(schemas.SYMBOLS).csv(path))


def _files(spark: SparkSession, path: str):
    """(file system, path) as Spark's own classes see them, so any storage works."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _files(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_written(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """A job's own output with its declared schema; empty when nothing has been written yet."""
    fs, p = _files(spark, path)
    return spark.read.schema(ddl).parquet(path) if fs.exists(p) else spark.createDataFrame([], ddl)


def newest_version(spark: SparkSession, path: str) -> int | None:
    """The largest n for which <path>/version=<n> has been written to its end; None without any."""
    fs, p = _files(spark, path)
    if not fs.exists(p):
        return None
    folders = [f.getPath() for f in fs.listStatus(p) if f.getPath().getName().startswith("version=")]
    done = [f.getName() for f in folders if fs.exists(_files(spark, f"{f}/_SUCCESS")[1])]
    return max((int(name.removeprefix("version=")) for name in done), default=None)


def read_newest(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The newest finished version of a table that is replaced as a whole, with the schema of table `name`."""
    return read_path(spark, f"{path}/version={newest_version(spark, path)}", name)


def table_stream(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """A stored table read as a stream of newly landed files, with its declared schema.

    path is normally a folder that files land in (Parquet, or JSON lines with
    fmt="json"); a single-file table is streamed by watching its folder for that
    file name.
    """
    reader = spark.readStream.schema(schemas.BY_NAME[name]).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, _, fname = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", fname).load(folder)
    return reader.load(path)


def comment_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                   fmt: str = "parquet") -> DataFrame:
    """Landed raw comments as an unbounded stream (Parquet or JSON-lines files arriving in a folder)."""
    return table_stream(spark, path, "raw_comments", max_files_per_trigger, fmt)


def comment_json_source(spark: SparkSession, path: str) -> DataFrame:
    """Backfill read of comments landed as JSON lines."""
    return spark.read.schema(schemas.RAW_COMMENTS).json(path)


def thread_json_source(spark: SparkSession, path: str) -> DataFrame:
    """Hot-thread fetches landed as JSON lines (posts with their flat comment lists)."""
    return spark.read.schema(schemas.THREADS).json(path)


def saved_pages(spark: SparkSession, path: str, capture_time: str) -> DataFrame:
    """Saved HTML pages from files, one row per file, stamped with one capture time."""
    return (spark.read.option("wholetext", True).text(path)
            .select(F.col("_metadata.file_path").alias("page_file"),
                    F.lit(capture_time).cast("timestamp_ntz").alias("process_datetime"),
                    F.col("value").alias("html")))
