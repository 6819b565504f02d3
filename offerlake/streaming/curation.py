"""Streaming curation and scoring of enriched offers."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, input_file_name

from offerlake import schemas
from offerlake.operators.curation import DEFAULT_VOCABULARY, CurationVocabulary, curate
from offerlake.sources.days import cluster_scan_by_day
from offerlake.sources.history import HistoryTable
from offerlake.sources.journal import Journal
from offerlake.sources.zones import enriched_zone
from offerlake.streaming.arrivals import Arrivals

_ENRICHED_WITH_FILE_SCHEMA = schemas.schema(schemas.ENRICHED, file=schemas.STRING)
_SCORE_COLUMNS = (
    "url",
    "scrap_date",
    "offer_id",
    "salary_equiv_monthly",
    "predicted_salary",
)


def curate_stream(
    source: Arrivals,
    history: HistoryTable,
    state_dir: str,
    vocabulary: CurationVocabulary = DEFAULT_VOCABULARY,
    follow_rewrites: bool = False,
) -> None:
    """Curate incoming enriched files into the history table. ``state_dir`` holds the checkpoint and journal.

    A day can span many micro-batches, so overwriting its partition from one batch would delete earlier rows. Each
    batch is therefore written to a journal, and the affected days are reloaded from it in full. This makes replays
    idempotent and allows source files to be deleted once processed.

    With ``follow_rewrites``, reloading a day drops rows whose source files no longer exist. Use it when the source
    is partitioned by day and the enricher overwrites those partitions.
    """
    history.prepare()
    journal = Journal(
        source.spark, f"{state_dir}/delivered", _ENRICHED_WITH_FILE_SCHEMA
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        if days := journal.file(batch_df, batch_id):
            df = journal.read(days)
            if follow_rewrites:
                current_files = (
                    enriched_zone(source.spark, source.path).read(days).inputFiles()
                )
                df = df.where(col("file").isin(current_files))
            history.replace_days(
                curate(cluster_scan_by_day(df), wording=vocabulary), is_clustered=True
            )

    enriched_df = source.stream(schemas.ENRICHED).withColumn("file", input_file_name())
    source.for_each_batch(enriched_df, load_batch, f"{state_dir}/progress")


def score_stream(
    source: Arrivals,
    model_path: str,
    output_dir: str,
    vocabulary: CurationVocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Curate incoming offers, score them with the saved salary model and append them to ``<output_dir>/scores``."""
    curated_df = curate(source.stream(schemas.ENRICHED), wording=vocabulary)
    scored_df = (
        PipelineModel.load(model_path).transform(curated_df).select(*_SCORE_COLUMNS)
    )
    source.run(
        scored_df.writeStream.format("parquet").option("path", f"{output_dir}/scores"),
        f"{output_dir}/progress",
    )
    return source.spark.read.schema(scored_df.schema).parquet(f"{output_dir}/scores")
