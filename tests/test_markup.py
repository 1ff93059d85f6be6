"""Test the HTML scanner against a full parser. All pages are synthetic."""

from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotcast.functions.markup import find_item_texts

MENU = '<div id="wait-menu">'
NUMBER = '<div class="data-number">'
FRAGMENTS = [
    *(
        MENU,
        NUMBER,
        NUMBER,
        "<div>",
        "</div>",
        "</div>",
        "</DIV >",
        "<DIV ID=wait-menu>",
    ),
    *(
        "<div title='a > b' class = 'wide data-number lit'>",
        '<div class="data-number-title">',
    ),
    *(
        '<div id="wait-menu-old">',
        '<div data-id="wait-menu">',
        '<span class="data-number">',
    ),
    *('<div class="data-number"/>', "</span>", "<br>", "<!DOCTYPE html>", "<divider>"),
    *(f"<!-- {MENU}{NUMBER}7</div> -->", f"<script>x='{NUMBER}8</div>'</script>"),
    *("<div class=data-number data-u=/a/>", "<div id=wait-menu data-url=/park/ride/>"),
    *("<div data-u=/a/ />", "<div class=data-number hidden/>", "<div data-u=/>"),
    *("15", " 2.5\n", "&nbsp;", "&#49;", "Closed", "&amp;"),
]


class DivTreeParser(HTMLParser):
    """Collect every div in document order, with its attributes, text and descendant divs."""

    def __init__(self, page: str) -> None:
        super().__init__()
        self.divs = []
        self.open = []
        self.in_script = False
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.in_script = tag == "script"
        if tag == "div":
            div = dict(attrs) | {"text": "", "within": []}
            for ancestor in self.open:
                ancestor["within"].append(div)
            self.divs.append(div)
            self.open.append(div)

    def handle_endtag(self, tag):
        self.in_script = False
        if tag == "div" and self.open:
            self.open.pop()

    def handle_data(self, data):
        for div in [] if self.in_script else self.open:
            div["text"] += data.strip()


def extract_wait_texts(page: str) -> list[str]:
    return find_item_texts(page, "wait-menu", "data-number", 2)


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=3),
    st.lists(st.sampled_from(FRAGMENTS)),
)
def test_scanner_matches_full_parser(before, after):
    page = "".join([*before, MENU, *after])
    menu = next(div for div in DivTreeParser(page).divs if div.get("id") == "wait-menu")
    number_divs = [
        div for div in menu["within"] if "data-number" in div.get("class", "").split()
    ]
    assert extract_wait_texts(page) == [div["text"] for div in number_divs[:2]]


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("", []),
        (f"{NUMBER}1</div>{NUMBER}2</div>", []),
        (f"{MENU}{NUMBER}1</div></div>{NUMBER}2</div>", ["1"]),
        (f"{MENU}{NUMBER}1</div>{NUMBER}2.", ["1", "2."]),
        (f'{MENU}{NUMBER}1</div><div class="data-num', ["1"]),
        (f"{MENU}{NUMBER}1 < 2</div>", ["1 < 2"]),
        (f"<!-- never closed {MENU}{NUMBER}1</div>", []),
    ],
)
def test_handles_missing_and_truncated_markup(page, texts):
    assert extract_wait_texts(page) == texts


@pytest.mark.parametrize(
    "page",
    [
        f"<div id=wait-menu data-url=/park/ride/>{NUMBER}15</div>{NUMBER}20</div></div>",
        f"{MENU}<div class=data-number data-u=/a/>15</div>{NUMBER}20</div></div>",
    ],
)
def test_trailing_slash_in_unquoted_attribute_does_not_close_tag(page):
    assert extract_wait_texts(page) == ["15", "20"]


def test_finds_numbers_at_end_of_large_page():
    filler = "<p class='x'>text</p>" * 50_000 + "<i " + "a=b " * 100_000 + ">"
    assert extract_wait_texts(
        f"{filler}{MENU}{filler}{NUMBER}1</div>{NUMBER}2</div>"
    ) == ["1", "2"]
