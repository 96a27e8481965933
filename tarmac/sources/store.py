"""Publishing results as catalog tables and views.

The rows of a new table version are written in full to a folder of their own,
and only then is the name pointed at that folder, by replacing a view over it
in one catalog call. Whatever fails before or in that call leaves the earlier
version readable with its old schema and rows. Old version folders are kept;
they are never deleted by this code.
"""

from __future__ import annotations

import re
import zlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tarmac.sources.tables import fresh_folder

_IDENTIFIER = re.compile(r"[^0-9A-Za-z_]")


def identifier(name: str) -> str:
    """A catalog-safe identifier for any table name.

    Catalogs allow letters, digits and underscores only. A name with other
    characters gets a checksum added, so that ``a-b`` and ``a_b`` stay apart.
    """
    cleaned = _IDENTIFIER.sub("_", name)
    return cleaned if cleaned == name and name else f"{cleaned}_{zlib.crc32(name.encode()):08x}"


class TableStore:
    """Versioned Parquet tables registered in one catalog database."""

    def __init__(self, spark: SparkSession, database: str = "tarmac", root: str | None = None):
        self.spark = spark
        self.database = identifier(database)
        base = root or spark.conf.get("spark.sql.warehouse.dir")
        self.root = f"{base.rstrip('/')}/{self.database}_versions"
        self._databases: set[str] = set()
        # Catalog tables over folders that several published tables share.
        self._shared: dict[str, str] = {}

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{identifier(name)}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{identifier(name)}")

    def write(self, df: DataFrame, name: str, by: str | None = None) -> str:
        """Write ``df`` to a new folder and return it.

        With ``by``, a number, the folder holds a table for each of its values.
        Rows should come sorted by it: a reader of one table then skips the others.
        """
        location = fresh_folder(f"{self.root}/{identifier(name)}", "v")
        df.write.mode("errorifexists").parquet(location)
        if by:
            self._share(location)
        return location

    def _share(self, location: str) -> None:
        """Register a folder that holds several tables, so that its schema is read once and not for each of them."""
        database = f"{self.database}_folders"
        table = f"`{database}`.`{identifier(location.rsplit('/', 1)[-1])}`"
        try:
            self._ensure_database(database)
            self.spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{location}'")
        except AnalysisException:  # a catalog may refuse column names that files can hold; tables then read their files
            return
        self._shared[location] = table

    def _ensure_database(self, database: str) -> None:
        if database not in self._databases:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
            self._databases.add(database)

    def publish(self, location: str, name: str) -> None:
        """Let table ``name`` show the rows of a written folder, in one catalog step.

        ``location`` may end in ``/column=value`` for one of several tables in a folder.
        """
        self._ensure_database(self.database)
        folder, _, part = location.rpartition("/")
        column, _, value = part.partition("=")
        source = f"SELECT * FROM parquet.`{location}`"
        if value:
            shared = self._shared.get(folder, f"parquet.`{folder}`")
            source = f"SELECT * EXCEPT (`{column}`) FROM {shared} WHERE `{column}` = {value}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {source}")

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Replace table ``name`` with ``df`` (schema and rows) in one catalog step."""
        self.publish(self.write(df, name), name)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def append(self, df: DataFrame, name: str) -> None:
        """Append rows to table ``name``, creating it on first use."""
        table = self.qualified(name)
        if self.exists(name):
            df.write.mode("append").insertInto(table)
            return
        location = fresh_folder(f"{self.root}/{identifier(name)}", "v")
        df.write.mode("errorifexists").parquet(location)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{location}'")


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a session view; every read recomputes it from its inputs."""
    df.createOrReplaceTempView(identifier(name))
    return df
