"""Versioned outputs. A rerun publishes a new version and nothing is overwritten or deleted.

An output is a directory of versions ``v00001``, ``v00002``, ... Each holds plain Parquet, CSV or
model files and is published only once its marker file exists. Readers use the latest published
version, so a job that fails mid-write leaves the previous version current, and a job can safely
read the output that it is about to replace.

A version of a bucketed table holds only the buckets that changed, plus an index that maps each
bucket to the version containing its current rows.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from gelsieve.functions.literals import quoted
from gelsieve.sources import files

PUBLISH_MARKER = "_PUBLISHED"
BUCKET_INDEX = "_buckets.json"
VERSION_PATTERN = "v[0-9][0-9][0-9][0-9][0-9]*"

# Strings may contain line breaks, so CSV files are not splittable and each is read by a single task.
CSV_FILE_ROWS = 50_000

# Standard CSV quoting that preserves whitespace, backslashes and line breaks in strings.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _list_version_numbers(spark: SparkSession, output: str, pattern: str) -> list[int]:
    names = (
        path.split("/")[0][1:] for path in files.glob_paths(spark, output, pattern)
    )
    return sorted(int(name) for name in names if name.isdigit())


def _version_path(output: str, version: int) -> str:
    return files.join(output, f"v{version:05d}")


def list_versions(spark: SparkSession, output: str) -> list[str]:
    """Return the paths of an output's published versions, oldest first."""
    versions = _list_version_numbers(
        spark, output, f"{VERSION_PATTERN}/{PUBLISH_MARKER}"
    )
    return [_version_path(output, version) for version in versions]


def current_version(spark: SparkSession, output: str) -> str:
    """Return the latest published version's path, or ``output`` if it is itself a published version."""
    published = list_versions(spark, output)
    if published:
        return published[-1]
    if files.exists(spark, files.join(output, PUBLISH_MARKER)):
        return output
    raise FileNotFoundError(f"Nothing has been published at {output}")


@contextmanager
def new_version(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield the next unused version path, and publish it if the context exits without an error."""
    path = _version_path(
        output,
        max(_list_version_numbers(spark, output, VERSION_PATTERN), default=0) + 1,
    )
    yield path
    files.write_json(spark, files.join(path, PUBLISH_MARKER), {})


def publish_table(rows: DataFrame, output: str) -> DataFrame:
    """Write rows as the next version of a Parquet table and read that version back."""
    spark = rows.sparkSession
    with new_version(spark, output) as path:
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(files.escape_glob(path))


def read_published(spark: SparkSession, output: str) -> DataFrame:
    """Read the current version of a Parquet table, bucketed or not."""
    version_path = current_version(spark, output)
    if index := RangeBucketIndex.of(spark, version_path):
        return index.read(spark, version_path.rstrip("/").rpartition("/")[0])
    return spark.read.parquet(files.escape_glob(version_path))


@dataclass(frozen=True)
class RangeBucketIndex:
    """Index of a table range-partitioned on an integer ``key``, with ``width`` key values per bucket."""

    key: str
    width: int
    version_of: dict[str, str] = field(default_factory=dict)
    schema: dict | None = None

    @classmethod
    def of(cls, spark: SparkSession, output: str) -> RangeBucketIndex | None:
        """Load an output's current index, or return None if the table is not bucketed."""
        path = files.join(current_version(spark, output), BUCKET_INDEX)
        return (
            cls(**files.read_json(spark, path)) if files.exists(spark, path) else None
        )

    @property
    def bucket(self) -> Column:
        return F.expr(f"string(nvl({quoted(self.key)}, 0) div {self.width})")

    def holding(self, rows: DataFrame) -> list[str]:
        """Return the distinct bucket IDs of the given rows."""
        return [bucket for (bucket,) in rows.select(self.bucket).distinct().collect()]

    def read(
        self, spark: SparkSession, output: str, buckets: Collection[str] | None = None
    ) -> DataFrame:
        """Read the given buckets, or all by default. Columns added in later versions are null in older rows."""
        selected = (
            self.version_of.keys()
            if buckets is None
            else self.version_of.keys() & buckets
        )
        paths = [
            files.join(output, self.version_of[bucket], f"_bucket={bucket}")
            for bucket in selected
        ]
        return spark.read.schema(StructType.fromJson(self.schema)).parquet(
            *map(files.escape_glob, paths)
        )

    def publish(
        self, rows: DataFrame, output: str, replaced_buckets: Collection[str] = ()
    ) -> DataFrame:
        """Publish a version with ``rows`` in place of ``replaced_buckets``, and return the full table."""
        spark = rows.sparkSession
        with new_version(spark, output) as path:
            bucketed_df = rows.withColumn("_bucket", self.bucket).hint(
                "rebalance", "_bucket"
            )
            bucketed_df.write.partitionBy("_bucket").parquet(path)
            written_buckets = (
                name.removeprefix("_bucket=")
                for name in files.glob_paths(spark, path, "_bucket=*")
            )
            version_of = {
                bucket: self.version_of[bucket]
                for bucket in self.version_of.keys() - replaced_buckets
            }
            version_of |= dict.fromkeys(written_buckets, path.rpartition("/")[2])
            index = replace(self, version_of=version_of, schema=rows.schema.jsonValue())
            files.write_json(spark, files.join(path, BUCKET_INDEX), asdict(index))
        return index.read(spark, output)


def publish_csv(rows: DataFrame, output: str) -> str:
    """Write rows as the next version of a CSV export and return that version's path.

    Each partition is written to numbered files of at most `CSV_FILE_ROWS` rows, so reading the files
    in name order preserves the sort order.
    """
    with new_version(rows.sparkSession, output) as path:
        rows.write.options(**CSV_OPTIONS, maxRecordsPerFile=CSV_FILE_ROWS).csv(path)
    return path


def publish_leaderboard(leaderboard: DataFrame, output: str) -> str:
    """Write a report with one row per model as a single CSV file, sorted by ``rank_no``."""
    return publish_csv(
        leaderboard.repartition(1).sortWithinPartitions("rank_no"), output
    )


def read_csv_export(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """Read the current version of a CSV export, validated against a schema. Empty strings become null."""
    rows = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST")
        .csv(files.escape_glob(current_version(spark, output)))
    )
    string_columns = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    return rows.withColumns(
        {name: F.expr(f"nullif({quoted(name)}, '')") for name in string_columns}
    )
