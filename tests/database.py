"""DuckDB views over the Parquet tables in an input folder."""

import duckdb
import pyarrow as pa

from closecast.plans import sql
from closecast.sources.inputs import SCHEMAS


class Database:
    """Runs the library's SQL files against an input folder and caches each result."""

    def __init__(self, folder: str):
        self.folder = folder
        self._connection = duckdb.connect()
        self._built = set(SCHEMAS)
        for table in SCHEMAS:
            self._connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )

    def table(self, name: str) -> pa.Table:
        """Return the named input table, or the result of the SQL file with that name."""
        if name not in self._built:
            for query_name, query in sql.resolve_query_dependencies(name).items():
                if query_name not in self._built:
                    self._connection.execute(f"CREATE TABLE {query_name} AS {query}")
                    self._built.add(query_name)
        return self._connection.sql(f"FROM {name}").to_arrow_table()

    def rows(self, name: str) -> list[dict]:
        return self.table(name).to_pylist()
