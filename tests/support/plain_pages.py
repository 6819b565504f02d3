"""Unoptimized reference HTML extraction using the standard library parser. Shares no code with offerlake."""

from dataclasses import dataclass, field
from html.parser import HTMLParser
from urllib.parse import urljoin

from tests.support.rows import BASE_URL

VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}


@dataclass(eq=False)
class Element:
    name: str = ""
    attributes: dict = field(default_factory=dict)
    parent: "Element | None" = None
    pieces: list[str] = field(default_factory=list)
    descendants: list["Element"] = field(default_factory=list)

    def is_a(self, tag: str | None, *test_ids: str) -> bool:
        return tag in (None, self.name) and (
            not test_ids or self.attributes.get("data-test") in test_ids
        )

    def all(self, tag: str | None, *test_ids: str) -> list["Element"]:
        return [element for element in self.descendants if element.is_a(tag, *test_ids)]

    def anchored(self, tag: str, anchor: str) -> list["Element"]:
        return [
            element
            for element in self.all(tag)
            if element.attributes.get("data-scroll-id") == anchor
        ]

    def text(self, separator: str = " ") -> str:
        return separator.join(
            fragment.strip() for fragment in self.pieces if fragment.strip()
        )


class _TreeBuilder(HTMLParser):
    RCDATA_CONTENT_ELEMENTS = ()

    def __init__(self):
        super().__init__()
        self.open = [Element()]
        self.piece = ""

    def end_piece(self):
        if self.piece and self.open[-1].name not in ("script", "style"):
            for element in self.open:
                element.pieces.append(self.piece)
        self.piece = ""

    def handle_data(self, data):
        self.piece += data

    def handle_comment(self, data):
        self.end_piece()

    def handle_startendtag(self, tag, attrs):
        self.end_piece()
        element = Element(tag, dict(attrs), self.open[-1])
        for ancestor in self.open:
            ancestor.descendants.append(element)
        return element

    def handle_starttag(self, tag, attrs):
        element = self.handle_startendtag(tag, attrs)
        if tag not in VOID_TAGS:
            self.open.append(element)

    def handle_endtag(self, tag):
        self.end_piece()
        if depths := [
            depth for depth, element in enumerate(self.open) if element.name == tag
        ]:
            del self.open[depths[-1] :]


def parse(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    builder.end_piece()
    return builder.open[0]


def _first(elements: list[Element]) -> Element:
    return elements[0] if elements else Element()


def _first_text(*candidates: list[Element]) -> str | None:
    return next(
        filter(None, (_first(elements).text() for elements in candidates)), None
    )


def _texts(elements) -> list[str] | None:
    return [element.text() for element in elements if element.text()] or None


def cards(html: str) -> list[dict]:
    def extract_raw_text(elements: list[Element]) -> str | None:
        return " ".join(elements[0].pieces) if elements else None

    listings = []
    for position, card in enumerate(
        parse(html).all("div", "default-offer", "recommended-offer")
    ):
        link = _first(card.all("a", "link-offer-title", "link-offer"))
        company_matches = card.all("a", "link-company-profile") + card.all(
            None, "text-company-name"
        )
        company_elements = [
            element for element in card.descendants if element in company_matches
        ]
        row = {
            "card_pos": position,
            "title_raw": extract_raw_text([link]) or link.attributes.get("title"),
            "company_raw": extract_raw_text(company_elements),
            "date_added_raw": extract_raw_text(card.all("p", "text-added")),
        }
        if row["title_raw"] and link.attributes.get("href"):
            listings.append(row | {"url": urljoin(BASE_URL, link.attributes["href"])})
    return listings


def _extract_validity(page: Element) -> str | None:
    match _texts(_first(page.all("div", "section-duration-info")).all("p")):
        case [text]:
            return text
        case [text, note, *_]:
            return (
                f"{text} {note}" if note[0] + note[-1] == "()" else f"{text} ({note})"
            )
    return None


def _extract_categories(page: Element) -> list[str] | None:
    item = _first(page.all("li", "it-specializations"))
    container = _first(
        [div for div in item.all("div") if div.parent is item][1:] + [item]
    )
    categories = (
        container.text()
        .replace("Specjalizacje:", "")
        .replace("Specializations:", "")
        .split(",")
    )
    return list(filter(None, map(str.strip, categories))) or None


def extract_details(html: str) -> dict:
    page = parse(html)

    def extract_benefit(*names: str) -> str | None:
        return _first_text(
            *(page.all("li", f"sections-benefit-{name}") for name in names)
        )

    def extract_bullets(sections: list[Element]) -> list[str] | None:
        bullet_items = {
            item
            for bullet_list in page.all("ul", "aggregate-bullet-model")
            for item in bullet_list.all("li")
        }
        return _texts(
            item for item in _first(sections).all("li") if item in bullet_items
        )

    def extract_technologies(kind: str) -> list[str] | None:
        return [
            span.text("") for span in page.all("span", f"item-technologies-{kind}")
        ] or None

    salary_divs = page.anchored("div", "contract-types-salary")
    unit_spans = [
        span
        for span in page.all("span")
        if any(span in div.descendants for div in salary_divs)
    ]
    subsections = page.all("div", "offer-sub-section")
    optional_sections = [
        s
        for s in subsections
        if (s.attributes.get("data-scroll-id") or "").startswith(
            "requirements-optional"
        )
    ]
    return {
        "job_title": _first_text(
            page.anchored("h1", "job-title"), page.all("h1", "text-positionName")
        ),
        "company_name": _first_text(
            page.anchored("h2", "employer-name"), page.all("h2", "text-employerName")
        ),
        "salary_raw": _first_text(page.all("div", "text-earningAmount")),
        "salary_unit_raw": _first_text(
            [span for span in unit_spans if span.parent in salary_divs], unit_spans
        ),
        "valid_until_raw": _extract_validity(page),
        "location": extract_benefit("workplaces"),
        "contract_type": extract_benefit("contracts"),
        "work_schedule": extract_benefit("work-schedule"),
        "position_level": extract_benefit("employment-type-name"),
        "work_mode": extract_benefit(
            "work-modes-hybrid", "work-modes-many", "work-modes-home-office"
        ),
        "specialization": _extract_categories(page),
        "responsibilities_list": _texts(
            _first(page.all("section", "section-responsibilities")).all("li")
        ),
        "requirements_mandatory": extract_bullets(
            page.all("section", "section-requirements")
        ),
        "requirements_optional": extract_bullets(optional_sections),
        "technologies_required": extract_technologies("expected"),
        "technologies_optional": extract_technologies("optional"),
    }


def extract_article(html: str | None) -> dict:
    page = parse(html)
    headlines = [
        element for element in page.all("h1") if element.parent.name == "article"
    ]
    return {
        "headline": _first_text(headlines, page.all("title")),
        "menu": _texts(_first(page.all("nav")).all("li")),
    }
