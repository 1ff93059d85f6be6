"""Test exact CRF inference and article-only text extraction. All pages are synthetic."""

from html.parser import HTMLParser
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from slotcast.llm.chain_crf import ChainCrf, NegativeLogLikelihood
from slotcast.llm.html_blocks import extract_leaf_blocks
from slotcast.llm.html_extraction import train_extractor, with_main_text
from slotcast.llm.html_features import extract_block_features
from slotcast.llm.queries import extract_page_main_texts, read_corpus_table
from tests.llm.corpora import collect_sorted_values, generate_text

PAGE_SCHEMA = "page_id long, html string, truth string"
LINKS = "<ul>" + "<li><a href=/x>Section</a>" * 5 + "</ul>"
LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1><p>{x}</p></header><nav>{links}</nav><div id=cookie-banner>{x}</div>"
        "<main><article><header><h1>{0}</h1></header><p>{1}<div class='ad'>{x}</div>"
        "<ul><li>{2}</ul><blockquote>{3}</blockquote><footer>{x}</footer>"
        "<section class=comments><article><p>{x}</p><p>{x}</p></article></section></article></main>"
        "<aside><p>{x}</p></aside><form><label>{x}</label><button>Go</button></form>"
    ),
    "named divs": (
        "<body class=has-sidebar><div id=header>{x}</div><div class='wrap with-sidebar'>"
        "<div class=postBody><h1>{0}</h1><div>{1}</div><h2>{2}</h2><p>{3}</p>"
        "<p><a href=/next>Read more</a></p></div><div class=sidebar><p>{x}</p></div></div>"
        "<div id=comments><p>{x}</p></div><p hidden>{x}</p>"
    ),
    "headline above the container": (
        "<div class=main-wrap><header><p>{x}</p></header><h1 class=post-title>{0}</h1>"
        "<div class=entry><p class=article-lead>{1}</p><p>{2}</p><pre>{3}</pre></div>"
        "<div><p>{x}</p></div></div>"
    ),
    "meaningless names": (
        "<div class=q1>{links}</div><div class=zz>We use cookies. {x}</div><div class=k7>"
        "<div class=b2><h1>{0}</h1><p>{1}</p><ol><li>{2}</li></ol><p>{3}</p></div>"
        "<div class=c9><h3>More</h3><p>{x}</p>{links}</div></div>"
        "<div class=u4><div><b>someone</b><p>{x}</p></div><div><b>other</b><p>{x}</p></div></div>"
    ),
    "bare": "<h1>{0}</h1>{1}<p>{2}<p>{3}",
    "anonymous divs": (
        "<div>{links}</div><div><h1>{0}</h1><p>{1}</p><p>{2}</p><p>{3}</p></div>"
        "<div>&copy; 2020 Somebody</div>"
    ),
    "table": (
        "<table><tr><td>{links}<td><h1>{0}</h1><p>{1}<p>{2}<p>{3}"
        "<tr><td>Copyright Somebody. All rights reserved.</table>"
    ),
    "topic in the class": (
        "<h1>{0}</h1><article class='post tag-social-media'><p>{1}<p>{2}<p>{3}</article>"
    ),
    "category in the class": (
        "<main><article class='post category-cookies'><h2>{0}</h2><p>{1}<p>{2}<p>{3}</article>"
    ),
    "state in the class": "<article class='post comments-open'><h2>{0}</h2><p>{1}<p>{2}<p>{3}",
    "section with an id": (
        "<article><h1>{0}</h1><p>{1}<section id=discussion><h2>{2}</h2><p>{3}</section></article>"
    ),
    "headings with ids": (
        "<article><h2 id=related-work>{0}</h2><p>{1}<h2 id=binary-search>{2}</h2><p>{3}</article>"
    ),
    "linked heading": "<article><h1>{0}</h1><p>{1}<h2><a href='#m'>{2}</a></h2><p>{3}</article>",
    "comment list within": (
        "<article><h1>{0}</h1><p>{1}<p>{2}<p>{3}<ol class=commentlist><li>{x}<li><p>{x}</ol>"
    ),
    "titled comments within": (
        "<article><h1>{0}</h1><p>{1}<p>{2}<p>{3}"
        "<section><h2>Comments</h2><article>{x}</article><article><p>{x}</article></section>"
    ),
}
UNTRAINED_CRF = ChainCrf.fit([], penalty=1)


def page(page_id: int, layout: str) -> tuple[int, str, str]:
    blocks = [generate_text((page_id, n_words), n_words) for n_words in (6, 70, 9, 40)]
    blocks[1:] = [f"{block}." for block in blocks[1:]]
    html = layout.format(*blocks, x=generate_text(page_id, 25) + ".", links=LINKS)
    return page_id, html, "\n".join(blocks)


@pytest.fixture(scope="module")
def field(spark, corpus_tables) -> ChainCrf:
    return train_extractor(read_corpus_table(spark, corpus_tables, "pages"))


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c<br>d\n\t e&nbsp;</p>f<p>g<p>h", ["a bc d e", "f", "g", "h"]),
        (
            "<title>t</title><style>p{}</style><script>'</p>'</script>a<!-- <p> -->b",
            ["ab"],
        ),
        ("<p title='a > b'>&lt;i&gt; &amp;amp; &#233; 1 < 2", ["<i> &amp; é 1 < 2"]),
        (
            "<svg/>a<svg><text>b</text></svg><i style='display: none'>c</i></div>d",
            ["ad"],
        ),
        ("<p>kept</p><script>never closed", ["kept"]),
        ("<p>kept</p><div class='cut", ["kept"]),
    ],
)
def test_extracts_leaf_blocks(html, blocks):
    assert [block.text for block in extract_leaf_blocks(html)[0]] == blocks


def test_viterbi_and_likelihood_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    feature_names = list("abcde")
    for length in range(1, 8):
        rows = [
            list(rng.choice(feature_names, 2, replace=False)) for _ in range(length)
        ]
        params = rng.normal(size=9)
        crf = ChainCrf(
            dict(zip(feature_names, params)), params[-4:].reshape(2, 2).tolist()
        )
        scores = {
            labels: sum(
                crf.weights[name]
                for row, label in zip(rows, labels)
                for name in row * label
            )
            + sum(crf.transitions[prev][curr] for prev, curr in pairwise(labels))
            for labels in product([False, True], repeat=length)
        }
        best_labels = max(scores, key=scores.get)
        assert crf.decode(rows) == list(best_labels)

        loss = NegativeLogLikelihood([(rows, best_labels)] * 2, feature_names)
        value, gradient = loss(params)
        assert value / 2 == pytest.approx(
            np.logaddexp.reduce([*scores.values()]) - scores[best_labels]
        )
        numerical_gradient = [
            (loss(params + step)[0] - loss(params - step)[0]) / 2e-6
            for step in 1e-6 * np.eye(9)
        ]
        np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-6)


def test_decode_resolves_ties_to_false():
    assert ChainCrf({}, [[0, 0], [0, 0]]).decode([["a"], []]) == [False, False]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_unseen_layouts(spark, field, layout):
    pages = [page(page_id, LAYOUTS[layout]) for page_id in range(20)]
    extracted_df = with_main_text(spark.createDataFrame(pages, PAGE_SCHEMA), field)
    assert collect_sorted_values(extracted_df, "text", "page_id") == [
        main_text for *_, main_text in pages
    ]
    assert not any(
        UNTRAINED_CRF.decode(extract_block_features(*extract_leaf_blocks(pages[0][1])))
    )


def test_training_labels_override_markup_heuristics(spark, field):
    inverted_layout = "<article><p class=teaser>{x}</p></article><aside><h1>{0}</h1><p>{1}<p>{2}<p>{3}"
    pages = [
        page(page_id, inverted_layout + "<p class=plug>{x}") for page_id in range(120)
    ]
    train_df, test_df = (
        spark.createDataFrame(split, PAGE_SCHEMA) for split in (pages[20:], pages[:20])
    )
    expected = [main_text for *_, main_text in pages[:20]]
    assert (
        collect_sorted_values(with_main_text(test_df, field), "text", "page_id")
        != expected
    )
    supervised_crf = train_extractor(train_df, main_text="truth")
    assert (
        collect_sorted_values(
            with_main_text(test_df, supervised_crf), "text", "page_id"
        )
        == expected
    )


class ArticleParser(HTMLParser):
    """Extract the paragraphs of a page's ``<article>`` using the standard library parser."""

    def read(self, html: str) -> str:
        self.blocks = []
        self.feed(html[html.index("<article>") : html.index("</article>")])
        self.close()
        return "\n".join(
            filter(None, (" ".join(block.split()) for block in self.blocks))
        )

    def handle_starttag(self, tag: str, _: list) -> None:
        if tag in ("article", "h1", "p"):
            self.blocks.append("")
        self.blocks[-1] += " " * (tag == "br")

    def handle_data(self, text: str) -> None:
        self.blocks[-1] += text


def test_extracts_article_blocks_from_supplied_pages(spark, corpus_tables):
    html_pages = collect_sorted_values(
        read_corpus_table(spark, corpus_tables, "pages"), "html", "page_id"
    )
    expected = [ArticleParser().read(html) for html in html_pages]
    assert (
        collect_sorted_values(
            extract_page_main_texts(spark, corpus_tables), "text", "page_id"
        )
        == expected
    )


def test_handles_edge_case_rows_and_long_deeply_nested_page(spark, field):
    long_html = "<article>" + "<div><b>Some words here." * 20_000 + "<p>The end."
    rows = [
        (0, None, None),
        (1, "", None),
        (2, LINKS, None),
        (3, long_html, None),
        (3, long_html, None),
    ]
    pages = spark.createDataFrame(rows, PAGE_SCHEMA).withColumn("text", lit(1))
    expected = ["", "", "", *["Some words here.\n" * 20_000 + "The end."] * 2]
    assert (
        collect_sorted_values(with_main_text(pages, field), "text", "page_id")
        == expected
    )
    assert (
        collect_sorted_values(
            with_main_text(pages, train_extractor(pages)), "text", "page_id"
        )
        == expected
    )


def test_trains_on_single_long_labelled_page(spark):
    lines = [f"Line {n}." for n in range(1200)]
    html = "".join(f"<p class={'ab'[n % 7 < 3]}>{line}" for n, line in enumerate(lines))
    expected = "\n".join(line for n, line in enumerate(lines) if n % 7 < 3)
    pages = spark.createDataFrame([(0, html, expected)], PAGE_SCHEMA)
    assert (
        with_main_text(pages, train_extractor(pages, "truth")).first().text == expected
    )


def test_empty_table_returns_no_rows(spark):
    pages = spark.createDataFrame([], PAGE_SCHEMA)
    assert with_main_text(pages, train_extractor(pages)).collect() == []
