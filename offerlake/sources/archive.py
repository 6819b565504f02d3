"""Archive of fetched offer pages, with a lightweight index so that daily runs avoid scanning all the HTML."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, input_file_name

from offerlake import schemas
from offerlake.operators.details import filter_pages_by_fetch_id, build_fetch_log
from offerlake.sources.files import glob, literal_path, read_metadata, write_metadata

_INDEX_SCHEMA = schemas.schema(
    url=schemas.STRING,
    fetch_id=schemas.LONG,
    has_html=schemas.BOOLEAN,
    file=schemas.STRING,
)


@dataclass(frozen=True)
class PageArchive:
    """The Parquet files under ``path``, listed on first access. Files may be added or deleted, but not modified.

    Each set of new files adds one part to the ``index`` directory. A manifest maps each part to its source files.
    It is written last, so parts left by an interrupted update are ignored.
    """

    spark: SparkSession
    path: str
    index: str

    def _read(self, files: list[str]) -> DataFrame:
        return self.spark.read.schema(schemas.DETAIL_PAGES).parquet(
            *map(literal_path, files)
        )

    @cached_property
    def fetches(self) -> DataFrame:
        """The ``url``, ``fetch_id``, ``has_html`` and ``file`` of every fetch. Only unindexed files are scanned."""
        current_files = set(
            self.spark.read.schema(schemas.DETAIL_PAGES).parquet(self.path).inputFiles()
        )
        manifest = read_metadata(self.spark, f"{self.index}/files.json") or {}
        if new_files := sorted(current_files.difference(*manifest.values())):
            part = f"part-{len(glob(self.spark, f'{self.index}/part-*')):06d}"
            index_df = build_fetch_log(self._read(new_files)).withColumn(
                "file", input_file_name()
            )
            index_df.hint("rebalance").write.parquet(f"{self.index}/{part}")
            manifest[part] = new_files
            write_metadata(self.spark, f"{self.index}/files.json", manifest)

        active_parts = {
            part: files
            for part, files in manifest.items()
            if not current_files.isdisjoint(files)
        }
        expired_files = sorted(set().union(*active_parts.values()) - current_files)
        index_df = self.spark.read.schema(_INDEX_SCHEMA).parquet(
            *(f"{self.index}/{part}" for part in active_parts)
        )
        return (
            index_df.where(~col("file").isin(expired_files))
            if expired_files
            else index_df
        )

    def holding(self, fetch_ids_df: DataFrame) -> DataFrame:
        """Read all pages from the files that contain a ``fetch_id`` in the materialized ``fetch_ids_df``."""
        return self._read(
            [
                row.file
                for row in filter_pages_by_fetch_id(self.fetches, fetch_ids_df)
                .select("file")
                .distinct()
                .collect()
            ]
        )
