"""The history table: a catalog table of all curated offers, partitioned by ``scrap_date``.

A JSON ledger in the table directory records each day's latest load ID and, once computed, its row count and write
time. Computing table statistics therefore scans only the partitions loaded since they were last computed.
"""

import json
import re
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, unix_millis
from pyspark.sql.types import StructType

from offerlake import schemas
from offerlake.session import session_settings
from offerlake.sources.days import (
    WriteResult,
    rebalance_by_day,
    is_in_days,
    write_with_metrics,
)
from offerlake.sources.files import (
    qualify_path,
    batched_listing_conf,
    glob,
    read_metadata,
    write_metadata,
)
from offerlake.sources.tables import conform_schema, create_empty_df


class HistoryLayoutError(RuntimeError):
    """Raised when the table's state does not allow overwriting individual day partitions."""


@dataclass(frozen=True)
class TableStats:
    """Row count and latest file modification time of a table or partition."""

    n_rows: int
    last_modified: datetime | None


@dataclass(frozen=True)
class HistoryTable:
    """The table ``namespace.table``.

    If it has to be created, its files go to the absolute path ``location``; by default the catalog decides.
    """

    spark: SparkSession
    name: str
    location: str | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+\.\w+", self.name, re.ASCII):
            raise ValueError(
                f"Expected a table name like namespace.table, got {self.name!r}"
            )

    @classmethod
    def open(
        cls, spark: SparkSession, name: str, location: str | None = None
    ) -> "HistoryTable":
        """Open the table, registering it if it is missing from the catalog but has files at ``location``.

        This lets a session-scoped catalog recover tables written by earlier sessions.
        """
        location = location and qualify_path(spark, location)
        table = cls(spark, name, location)
        if (
            location
            and not table.exists()
            and glob(spark, f"{location}/{{scrap_date=*,*.parquet}}")
        ):
            table.create_namespace()
            spark.catalog.createTable(name, location, "parquet")
            table._adopt_day_folders()
        return table

    @property
    def migration_name(self) -> str:
        """The name of the partitioned staging table used during a migration."""
        return f"{self.name}__migrating"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def is_partitioned_by_day(self) -> bool:
        return self.describe().get("partition_columns") == ["scrap_date"]

    def describe(self) -> dict:
        """Return the table's catalog metadata."""
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").first()[0]
        )

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the table does not exist yet."""
        return (
            self.spark.table(self.name)
            if self.exists()
            else create_empty_df(self.spark, schemas.CURATED)
        )

    def days(self) -> list[date]:
        """Return the dates of all partitions, including empty ones."""
        partitions = (
            row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        )
        return sorted(
            date.fromisoformat(name[-10:]) for name in partitions if name[-1].isdigit()
        )

    def load_marks(self) -> dict[date, str | None]:
        """Return the load ID of each day in the ledger. It changes after every completed overwrite of that day."""
        return {day: entry.get("mark") for day, entry in self._read_ledger().items()}

    def day_stats(self) -> dict[date | None, TableStats]:
        """Return the row count and last write time of each day."""
        ledger, days = self._read_ledger(), self.days()
        cached_days = [day for day in days if "n_rows" in ledger.get(day, {})]
        with session_settings(self.spark, batched_listing_conf(self.spark)):
            df = self.spark.table(self.name).select(
                "scrap_date", "_metadata.file_modification_time"
            )
            uncached_by_day = df.where(
                ~is_in_days("scrap_date", cached_days) | isnull("scrap_date")
            ).groupBy("scrap_date")
            new_stats = uncached_by_day.agg(
                count("*"), unix_millis(F.max("file_modification_time"))
            ).collect()
        for day, n_rows, written_at in new_stats:
            ledger[day] = ledger.get(day, {}) | {
                "n_rows": n_rows,
                "written_at": written_at,
            }
        if new_stats:
            self._write_ledger(ledger)
        entries = (
            (day, ledger[day]) for day in (*cached_days, *(row[0] for row in new_stats))
        )
        return {
            day: TableStats(e["n_rows"], datetime.fromtimestamp(e["written_at"] / 1000))
            for day, e in entries
        }

    def stats(self) -> TableStats:
        """Return the row count and last write time of the whole table."""
        daily_stats = self.day_stats().values()
        return TableStats(
            sum(s.n_rows for s in daily_stats),
            max((s.last_modified for s in daily_stats), default=None),
        )

    def create_namespace(self) -> None:
        """Create the table's namespace if it does not exist, at the parent directory of ``location`` if set."""
        statement = f"CREATE NAMESPACE IF NOT EXISTS {self.name.partition('.')[0]}"
        self._run_located(
            statement, self.location and self.location.rstrip("/").rpartition("/")[0]
        )

    def prepare(self, schema: StructType = schemas.CURATED) -> None:
        """Create the namespace and table if needed. Raise on incorrect partitioning or an interrupted migration."""
        if self.exists():
            if not self.is_partitioned_by_day():
                raise HistoryLayoutError(
                    f"{self.name} is not partitioned by scrap_date, so loading a day would replace all of "
                    "it. Nothing was written. Run the migrate job once, then load again."
                )
        elif self.spark.catalog.tableExists(self.migration_name):
            raise HistoryLayoutError(
                f"The migration of {self.name} was interrupted. Run it again first."
            )
        else:
            self.create_namespace()
            statement = f"CREATE TABLE {self.name} ({schema.toDDL()}) USING parquet PARTITIONED BY (scrap_date)"
            self._run_located(statement, self.location)
            self._adopt_day_folders()

    def replace_days(
        self, df: DataFrame, days: Collection[date] = (), is_clustered: bool = False
    ) -> WriteResult:
        """Overwrite the partitions present in ``df`` and truncate the rest of ``days``. Others are untouched.

        ``df`` is conformed to the table schema by column name: extra columns are dropped and missing ones are null.
        Rows are repartitioned by day first, unless ``is_clustered`` indicates that they already are.
        """
        self.prepare()
        conformed_df = conform_schema(df, self.spark.table(self.name).schema)
        result = write_with_metrics(
            conformed_df if is_clustered else rebalance_by_day(conformed_df),
            "scrap_date",
            self._insert,
        )
        if empty_days := set(days) - result.days:
            for day in sorted(empty_days.intersection(self.days())):
                self._empty(day)
        self._write_ledger(
            self._read_ledger()
            | dict.fromkeys(result.days | empty_days, {"mark": uuid.uuid4().hex})
        )
        return result

    def _ledger_path(self) -> str:
        return f"{self.describe()['location']}/_ledger.json"

    def _read_ledger(self) -> dict[date, dict]:
        entries = read_metadata(self.spark, self._ledger_path()) or {}
        return {date.fromisoformat(day): entry for day, entry in entries.items()}

    def _write_ledger(self, ledger: dict[date | None, dict]) -> None:
        write_metadata(
            self.spark,
            self._ledger_path(),
            {day.isoformat(): entry for day, entry in ledger.items() if day},
        )

    # The overwrite mode is set per statement so that it does not depend on the session's setting.
    def _insert(self, df: DataFrame) -> None:
        statement = f"INSERT OVERWRITE {self.name} WITH (partitionOverwriteMode = 'dynamic') TABLE {{rows}}"
        self.spark.sql(statement, rows=df)

    def _empty(self, day: date) -> None:
        statement = (
            f"INSERT OVERWRITE {self.name} WITH (partitionOverwriteMode = 'static') "
            f"PARTITION (scrap_date = '{day.isoformat()}') TABLE {{rows}}"
        )
        self.spark.sql(
            statement,
            rows=create_empty_df(self.spark, self.read().schema).drop("scrap_date"),
        )

    def _adopt_day_folders(self) -> None:
        if self.location and glob(self.spark, f"{self.location}/scrap_date=*"):
            self.spark.catalog.recoverPartitions(self.name)

    def _run_located(self, statement: str, location: str | None) -> None:
        if location:
            self.spark.sql(
                f"{statement} LOCATION :location", args={"location": location}
            )
        else:
            self.spark.sql(statement)
