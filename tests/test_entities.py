"""Tests for repost and employer entity resolution on long match chains and large connected components."""

from offerlake import schemas
from offerlake.analytics.entities import employer_resolution, repost_groups
from tests.support.compare import values
from tests.support.rows import card, create_df, make_offer


def test_reposts_match_transitively_on_title_or_responsibilities_within_max_gap(spark):
    def make_posting(offer_id, day_offset, title, responsibility=None):
        return make_offer(
            offer_id,
            day_offset,
            company_name="Acme",
            job_title=title,
            responsibilities_list=responsibility and [responsibility],
        )

    chain = [
        make_posting(1000 + n, 45 * n, f"title {n // 2}", f"duty {(n + 1) // 2}")
        for n in range(60)
    ]
    duplicates = [make_posting(5000 + n, 0, "Copy", "Same") for n in range(3000)]
    beyond_max_gap = [make_posting(1, 0, "Again"), make_posting(2, 46, "Again")]
    groups = repost_groups(
        create_df(spark, chain + duplicates + beyond_max_gap, schemas.CURATED)
    ).groupBy("group_id", "group_size")
    assert values(groups.count(), "group_id", "group_size", "count") == [
        ("1", 1, 1),
        ("1000", 60, 60),
        ("2", 1, 1),
        ("5000", 3000, 3000),
    ]


def test_resolves_employer_across_renames_and_spelling_variants(spark):
    cards = [
        card(n, day_offset, company_raw=name)
        for n in range(40)
        for day_offset, name in enumerate([f"F{n} SA", f"f{n + 1}"])
    ]
    cards += [card(90, company_raw=" F7 SA\xa0"), card(91, company_raw="F7 SA SA")]
    employers_df = employer_resolution(create_df(spark, cards, schemas.RAW))
    assert set(values(employers_df, "employer", "n_names")) == {
        ("F7 SA", 80),
        ("F7 SA SA", 1),
    }
