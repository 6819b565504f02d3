"""Tests for competitor matching against a brute-force baseline. A third of the synthetic offers have long tag lists."""

from random import Random

import pyarrow.parquet as pq

from offerlake.analytics.competitors import similar_offers
from offerlake.sources import scratch

OFFER_SCHEMA = "offer_id string, company_name string, position_level string, technologies_required array<string>"


def generate_skewed_offers() -> list[tuple]:
    """Generate skewed offers: about half share one employer, and every fifth reuses one of three tag lists."""
    random = Random(0)
    tags = [f"tag{n}" for n in range(120)]
    tag_lists = [
        random.sample(tags, random.randint(1, 10) if n % 3 else random.randint(11, 70))
        for n in range(300)
    ]
    offers = []
    for n in range(len(tag_lists)):
        company = random.choice(["agency", f"firm{n % 7}"])
        offers.append(
            (
                str(n),
                company,
                "mid" if n % 4 else None,
                tag_lists[n if n % 5 else n % 3],
            )
        )
    return offers + [
        ("few", "agency", "head", tags[:40]),
        ("rivals", "firm0", "head", tags[39:80]),
    ]


def brute_force_top_matches(offers: list[tuple]) -> list[tuple]:
    expected = []
    for offer_id, company, level, tags in offers:
        candidates = sorted(
            (-len({*tags} & {*other_tags}) / len({*tags, *other_tags}), other_id)
            for other_id, other_company, other_level, other_tags in offers
            if other_company != company
            and other_level == level
            and {*tags} & {*other_tags}
        )
        expected += [
            (offer_id, rank, other_id, -neg_jaccard)
            for rank, (neg_jaccard, other_id) in enumerate(candidates[:5], 1)
        ]
    return expected


def test_top_matches_are_exact_for_any_tag_list_length(spark, either_route):
    offers = generate_skewed_offers()
    expected = brute_force_top_matches(offers)
    assert sorted(
        map(
            tuple, similar_offers(spark.createDataFrame(offers, OFFER_SCHEMA)).collect()
        )
    ) == sorted(expected)


def test_splitting_frequent_tags_and_duplicates_across_groups_preserves_matches(spark):
    random = Random(1)
    tags = [f"tag{n}" for n in range(7)]
    offers = [
        (f"a{n}", f"firm{n % 9 // 2}", "mid", random.sample(tags, random.randint(1, 3)))
        for n in range(500)
    ]
    offers += [
        (f"b{n}", "agency" if n > 2 else "firm0", "mid", tags[:4]) for n in range(40)
    ] + generate_skewed_offers()
    matches_df = similar_offers(
        spark.createDataFrame(offers, OFFER_SCHEMA), combined_tags=4, group_size=256
    )
    assert sorted(map(tuple, matches_df.collect())) == sorted(
        brute_force_top_matches(offers)
    )


def test_does_not_materialize_subsets_or_candidate_pairs(spark, tmp_path, monkeypatch):
    random = Random(2)
    tags = [f"tag{n}" for n in range(40)]
    offers = [
        (str(n), f"firm{n}", "mid", random.sample(tags, 8 if n % 2 else 20))
        for n in range(1200)
    ]
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    matches = similar_offers(spark.createDataFrame(offers, OFFER_SCHEMA)).collect()
    assert sorted(map(tuple, matches)) == sorted(brute_force_top_matches(offers))
    assert (
        0
        < sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        < 10 * len(offers)
    )
