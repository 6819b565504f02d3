"""Queries that extract listing cards and offer fields from fetched pages."""

from pyspark.sql import DataFrame, SparkSession

from offerlake import schemas
from offerlake.operators import crawl, details
from offerlake.operators.board import DETAIL_FIELDS
from offerlake.operators.extraction import extract_fields, first_text, text_list
from offerlake.operators.markup import tag
from offerlake.sources.tables import read_table

# Example selectors for a site other than the job board: an article's headline and menu.
ARTICLE_FIELDS = {
    "headline": first_text(tag("h1").child_of(tag("article")), tag("title")),
    "menu": text_list(tag("li").inside(tag("nav").first())),
}


def _extract_detail_fields(
    spark: SparkSession, data_dir: str, *names: str
) -> DataFrame:
    fields = {name: DETAIL_FIELDS[name] for name in names}
    return details.extract_details(
        read_table(spark, data_dir, "detail_pages"), fields, ["fetch_id"]
    )


def extract_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, employer, raw date and absolute URL of each valid card on the fetched listing pages."""
    return crawl.extract_listings(read_table(spark, data_dir, "listing_pages"))


def crawl_page_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and card count of each listing page in each crawl."""
    return crawl.classify_crawl_pages(
        read_table(spark, data_dir, "listing_pages")
    ).select(*schemas.PAGE_STATUS.names)


def extract_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all sixteen raw fields from each fetched detail page."""
    return details.extract_details(read_table(spark, data_dir, "detail_pages"))


def extract_offer_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the nine scalar fields from each detail page."""
    salary_fields = ("salary_raw", "salary_unit_raw")
    employment_fields = (
        "contract_type",
        "work_schedule",
        "position_level",
        "work_mode",
    )
    return _extract_detail_fields(
        spark,
        data_dir,
        "job_title",
        "company_name",
        *salary_fields,
        "location",
        *employment_fields
    )


def extract_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw expiry text from each detail page."""
    return _extract_detail_fields(spark, data_dir, "valid_until_raw")


def extract_offer_bullets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the responsibilities and the mandatory and optional requirements from each detail page."""
    return _extract_detail_fields(
        spark,
        data_dir,
        "responsibilities_list",
        "requirements_mandatory",
        "requirements_optional",
    )


def extract_offer_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the category labels and technology tags from each detail page."""
    return _extract_detail_fields(
        spark,
        data_dir,
        "specialization",
        "technologies_required",
        "technologies_optional",
    )


def extract_with_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the headline and menu from another site's pages, reusing the extractors with custom selectors."""
    return extract_fields(
        read_table(spark, data_dir, "pages"), ARTICLE_FIELDS, ["page_id"]
    )


def extraction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute extraction coverage per field and fetch date."""
    return details.compute_extraction_coverage(
        read_table(spark, data_dir, "detail_pages")
    )
