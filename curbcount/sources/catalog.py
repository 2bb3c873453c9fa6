"""Named tables in Spark's catalog."""

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbcount.sources.files import join_path, qualify_path

_QUALIFIED_NAME_PATTERN = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)+", re.ASCII)


@dataclass(frozen=True)
class CatalogTable:
    """A Parquet table called ``namespace.table``.

    Each version's files lie in a folder of their own, under ``location`` or else under the
    namespace's folder. Earlier versions stay there for their readers, until a retention job runs.
    """

    name: str
    location: str | None = None

    def __post_init__(self) -> None:
        if not _QUALIFIED_NAME_PATTERN.fullmatch(self.name):
            raise ValueError(
                f"expected a table name like namespace.table, got {self.name!r}"
            )

    @classmethod
    def in_folder(cls, output_dir: str, table_name: str) -> "CatalogTable":
        """Return a table located under ``output_dir``, in a namespace unique to that directory."""
        namespace = f"curbcount_{uuid.uuid5(uuid.NAMESPACE_URL, join_path(output_dir)).hex[:12]}"
        return cls(f"{namespace}.{table_name}", join_path(output_dir, "tables"))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table from the catalog by name."""
        return spark.table(self.name)

    def replace(
        self,
        df: DataFrame,
        schema: StructType | None = None,
        row_count: int | None = None,
    ) -> DataFrame:
        """Replace the table with ``df`` and return it, creating the namespace if needed.

        If ``schema`` is given, the table is declared with it and columns are inserted by position.
        Data is staged in a new directory and validated against ``row_count``, if given, so a failure
        leaves the previous version intact. The table is then atomically pointed at the new directory,
        or dropped and recreated (not atomically) if the schema has changed.
        """
        spark = df.sparkSession
        schema = schema or df.schema
        version = uuid.uuid4().hex
        version_dir = join_path(self._parent_folder(spark), version)
        staging_table = f"{self.name}_{version}"
        staging_schema = spark.catalog.createTable(
            staging_table, version_dir, "parquet", schema
        ).schema
        try:
            df.write.insertInto(staging_table)
            if (
                row_count is not None
                and (actual_count := spark.table(staging_table).count()) != row_count
            ):
                raise ValueError(
                    f"{self.name} would have {actual_count} rows instead of {row_count}"
                )
        finally:
            spark.sql(f"DROP TABLE {staging_table}")
        if (
            spark.catalog.tableExists(self.name)
            and self.read(spark).schema == staging_schema
        ):
            spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION :folder", {"folder": version_dir}
            )
        else:
            spark.sql(f"DROP TABLE IF EXISTS {self.name}")
            spark.catalog.createTable(self.name, version_dir, "parquet", schema)
        return self.read(spark)

    def _parent_folder(self, spark: SparkSession) -> str:
        namespace, _, table_name = self.name.rpartition(".")
        create_sql = f"CREATE NAMESPACE IF NOT EXISTS {namespace}"
        if self.location:
            parent_dir = qualify_path(spark, self.location)
            spark.sql(f"{create_sql} LOCATION :parent", {"parent": parent_dir})
        else:
            spark.sql(create_sql)
            parent_dir = spark.catalog.getDatabase(namespace).locationUri
        return join_path(parent_dir, f"{table_name.lower()}_versions")
