"""HTML selectors for the job board's pages. Pass different selectors to the jobs if the site layout changes."""

from dataclasses import dataclass

from offerlake.operators.extraction import (
    comma_list,
    first_text,
    tag_list,
    text_list,
    text_with_note,
)
from offerlake.operators.markup import Selector, tag

BASE_URL = "https://jobs.example.com"


def _select_by_data_test(tag_name: str | None, test_id: str) -> Selector:
    return tag(tag_name, {"data-test": test_id})


def _select_by_scroll_id(tag_name: str, scroll_id: str) -> Selector:
    return tag(tag_name, {"data-scroll-id": scroll_id})


@dataclass(frozen=True)
class CardLayout:
    """Selectors for the offer cards on a results page and the fields within each card."""

    card: Selector = _select_by_data_test(
        "div", "default-offer"
    ) | _select_by_data_test("div", "recommended-offer")
    link: Selector = _select_by_data_test(
        "a", "link-offer-title"
    ) | _select_by_data_test("a", "link-offer")
    company: Selector = _select_by_data_test(
        "a", "link-company-profile"
    ) | _select_by_data_test(None, "text-company-name")
    date_added: Selector = _select_by_data_test("p", "text-added")


CARD_LAYOUT = CardLayout()

_SALARY_BOX = _select_by_scroll_id("div", "contract-types-salary")
_CATEGORIES = _select_by_data_test("li", "it-specializations").first()
_BULLET = tag("li").inside(_select_by_data_test("ul", "aggregate-bullet-model"))
_OPTIONAL_BLOCK = tag(
    "div",
    {"data-test": "offer-sub-section"},
    {"data-scroll-id": "requirements-optional"},
)

# Extractors for the sixteen fields on an offer's detail page.
DETAIL_FIELDS = {
    "job_title": first_text(
        _select_by_scroll_id("h1", "job-title"),
        _select_by_data_test("h1", "text-positionName"),
    ),
    "company_name": first_text(
        _select_by_scroll_id("h2", "employer-name"),
        _select_by_data_test("h2", "text-employerName"),
    ),
    "salary_raw": first_text(_select_by_data_test("div", "text-earningAmount")),
    "salary_unit_raw": first_text(
        tag("span").child_of(_SALARY_BOX), tag("span").inside(_SALARY_BOX)
    ),
    "valid_until_raw": text_with_note(
        tag("p").inside(_select_by_data_test("div", "section-duration-info").first())
    ),
    "location": first_text(_select_by_data_test("li", "sections-benefit-workplaces")),
    "contract_type": first_text(
        _select_by_data_test("li", "sections-benefit-contracts")
    ),
    "work_schedule": first_text(
        _select_by_data_test("li", "sections-benefit-work-schedule")
    ),
    "position_level": first_text(
        _select_by_data_test("li", "sections-benefit-employment-type-name")
    ),
    "work_mode": first_text(
        _select_by_data_test("li", "sections-benefit-work-modes-hybrid"),
        _select_by_data_test("li", "sections-benefit-work-modes-many"),
        _select_by_data_test("li", "sections-benefit-work-modes-home-office"),
    ),
    "specialization": comma_list(
        tag("div").child_of(_CATEGORIES).nth(1),
        _CATEGORIES,
        labels=("Specjalizacje:", "Specializations:"),
    ),
    "responsibilities_list": text_list(
        tag("li").inside(
            _select_by_data_test("section", "section-responsibilities").first()
        )
    ),
    "requirements_mandatory": text_list(
        _BULLET.inside(_select_by_data_test("section", "section-requirements").first())
    ),
    "requirements_optional": text_list(_BULLET.inside(_OPTIONAL_BLOCK.first())),
    "technologies_required": tag_list(
        _select_by_data_test("span", "item-technologies-expected")
    ),
    "technologies_optional": tag_list(
        _select_by_data_test("span", "item-technologies-optional")
    ),
}
