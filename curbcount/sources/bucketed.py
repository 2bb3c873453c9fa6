"""Parquet tables bucketed by a key, so that joins on that key do not shuffle the table."""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbcount.sources.files import (
    create_text,
    join_path,
    qualify_path,
    read_text,
    list_visible_names,
)


def get_bucket_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, capped at Spark's maximum bucket count."""
    config_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    return min(int(spark.conf.get(config_key)) for config_key in config_keys)


class BucketedTable:
    """A single-writer table under ``path``, bucketed by ``key`` and fully rewritten on each write.

    Bucketing can only be declared through the catalog, so each access temporarily registers the
    data directory as a table.
    """

    def __init__(self, spark: SparkSession, path: str, key: str) -> None:
        self.spark, self.key = spark, key
        self.path = qualify_path(spark, path)
        self._versions = join_path(self.path, "versions")

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not exist."""
        if not list_visible_names(self.spark, self._versions):
            self.replace(df)

    def replace(self, df: DataFrame) -> None:
        """Write one sorted file per bucket to a new directory, then atomically commit that version."""
        table_name = f"curbcount_{uuid.uuid4().hex}"
        num_buckets = get_bucket_count(self.spark)
        writer = df.repartition(num_buckets, self.key).write.bucketBy(
            num_buckets, self.key
        )
        writer.sortBy(self.key).saveAsTable(
            table_name, "parquet", path=join_path(self.path, table_name)
        )
        manifest = {
            "name": table_name,
            "buckets": num_buckets,
            "ddl": self.spark.table(table_name).schema.toDDL(),
        }
        self.spark.sql(f"DROP TABLE {table_name}")
        version = len(list_visible_names(self.spark, self._versions))
        create_text(
            self.spark, self._versions, f"{version:012d}.json", json.dumps(manifest)
        )

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        manifest_path = join_path(
            self._versions, list_visible_names(self.spark, self._versions)[-1]
        )
        manifest = json.loads(read_text(self.spark, manifest_path))
        table_name = f"curbcount_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {table_name} ({manifest['ddl']}) USING parquet CLUSTERED BY ({self.key})"
            f" SORTED BY ({self.key}) INTO {manifest['buckets']} BUCKETS LOCATION :folder",
            {"folder": join_path(self.path, manifest["name"])},
        )
        try:
            return self.spark.table(table_name)
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def matching(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the rows whose key is in ``lookup_keys``, which should already be materialised.

        A min/max filter on the key lets the scan skip data outside the requested range.
        """
        min_key, max_key = lookup_keys.agg(F.min(self.key), F.max(self.key)).first()
        candidates = self.read().filter(F.col(self.key).between(min_key, max_key))
        return candidates.join(lookup_keys.select(self.key), self.key, "left_semi")
