import html
import random
import re

import pytest

from tablewash.llm import queries
from tablewash.llm.html_extraction import extract_main_text, extract_host_texts
from tablewash.llm.wrappers import Shape, Slot, match_trees
from tests.helpers import assert_same_rows, table
from tests.llm.corpora import generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def make_article(seed):
    """Return the HTML and expected plain text of a generated article."""
    title, *paragraphs = blocks = [
        generate_text((seed, block), 12) for block in range(3 + seed % 4)
    ]
    return f"<h1>{title}</h1>" + "".join(
        f"<p>{text}</p>" for text in paragraphs
    ), "\n\n".join(blocks)


def make_unlabelled_page(seed):
    """Build a page whose boilerplate can only be detected by comparing it with other pages."""
    optional_table = (
        "<table><tr><td>Closed on holidays<td>Call us</table>" if seed % 2 else ""
    )
    inner_html = f"<div>We tell you everything</div>{optional_table}{make_article(seed)[0]}<div>{generate_text('terms', 200)}</div>"
    return f"<body><div>The Daily Example</div><div>{inner_html}</div><p>All rights reserved</p></body>"


def test_tree_matching_preserves_order_and_prefers_higher_scoring_subtree():
    def make_tree(node_cls, tag, *children):
        return node_cls(
            tag, "", tuple(children) if node_cls is Shape else list(children)
        )

    page = make_tree(
        Shape,
        "body",
        make_tree(Shape, "h1"),
        make_tree(Shape, "div", make_tree(Shape, "p"), make_tree(Shape, "ul")),
    )
    expected_slot = make_tree(Slot, "div", make_tree(Slot, "p"), make_tree(Slot, "ul"))
    wrapper = make_tree(
        Slot, "body", make_tree(Slot, "div"), expected_slot, make_tree(Slot, "h1")
    )
    assert match_trees(page, wrapper) == (8, {page.children[1]: expected_slot})


@pytest.mark.parametrize("n_pages", [4, 150])
def test_removes_constant_nodes_as_boilerplate_in_every_cohort(spark, n_pages):
    rows = [
        (seed, f"http://daily.test/{seed}", make_unlabelled_page(seed))
        for seed in range(n_pages)
    ]
    actual = extract_main_text(
        table(
            spark,
            PAGES_SCHEMA,
            [*rows, (-1, "http://alone.test/", make_unlabelled_page(0))],
        )
    ).collect()
    texts = {row.page_id: row.text for row in actual}
    assert generate_text("terms", 200) in texts.pop(-1)
    assert texts == {seed: make_article(seed)[1] for seed in range(n_pages)}


@pytest.mark.parametrize(
    "wrap",
    ["<article>{}</article>", "<main>{}</main>", "<div class=has-comments>{}</div>"],
)
@pytest.mark.parametrize("n_pages", [1, 6])
def test_removes_boilerplate_that_varies_between_pages(wrap, n_pages):
    def make_page(seed):
        noise = generate_text(-seed, 150)
        inner_html = f"{make_article(seed)[0]}<div class='inlineAd'>{noise}</div><ul><li><a href='/x'>{noise}</a></ul>"
        return (
            f"<title>{noise}</title><header><h1>Site</h1></header><nav>{noise}</nav><div id=cookie-bar>{noise}</div>"
            f"{wrap.format(inner_html)}<aside>{noise}</aside><section id=comments><article><p>{noise}</article></section>"
            f"<form><label>{noise}</label></form><p hidden>{noise}</p><footer>{noise}</footer>"
        )

    assert extract_host_texts(list(map(make_page, range(n_pages)))) == [
        make_article(seed)[1] for seed in range(n_pages)
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "{teasers}<div>{title}{body}</div>{comments}",
        "<div>{teasers}{title}<div>{body}</div>{comments}</div>",
        "<main><div>{title}</div><div><div>{body}</div></div>{comments}</main>",
        "{teasers}{title}{body}{comments}",
        "<table><tr><td>{teasers}<td>{title}{body}<td>{comments}</table>",
    ],
)
@pytest.mark.parametrize("n_pages", [1, 4])
def test_removes_unlabelled_comments_and_teasers_even_when_longer_than_article(
    layout, n_pages
):
    def make_page(seed):
        title, _, body = make_article(seed)[0].partition("</h1>")
        teasers = "".join(
            f"<div><h2>{generate_text((seed, -n), 3)}</h2><p>{generate_text((-n, seed), 9)}</div>"
            for n in (1, 2)
        )
        comments = "".join(
            f"<div><b>reader {n}</b><p>{generate_text((n, n, seed), 40)}</div>"
            for n in range(9)
        )
        boilerplate = {
            "teasers": f"<div>{teasers}</div>",
            "comments": f"<div><h3>Have your say</h3>{comments}</div>",
        }
        return layout.format(title=f"{title}</h1>", body=body, **boilerplate)

    assert extract_host_texts(list(map(make_page, range(n_pages)))) == [
        make_article(seed)[1] for seed in range(n_pages)
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "<div><section><h1>{}</h1><p>{}</section><section><h2>{}</h2><p>{}</section></div>",
        "<div><h1>{}</h1><div>{}</div><div>{}</div><div>{}</div></div>",
        "<div><div>{}</div><div>{}</div><div>{}</div><div>{}</div></div>",
        "<div><h1>{}</h1><p>{}<ul><li>{}</ul><table><tr><td>{}</table></div>",
        "<div><div><h1>{}</h1><p>{}</div><div><p>{}<p>{}</div></div>",
    ],
)
def test_extracts_all_blocks_of_multi_section_article(layout):
    blocks = [
        generate_text(seed, n_words) for seed, n_words in enumerate((5, 15, 60, 30))
    ]
    assert extract_host_texts([layout.format(*blocks)]) == ["\n\n".join(blocks)]


def test_removes_shared_sentence_only_when_enough_pages_contain_it():
    pages = [
        f"<article>{make_article(seed)[0]}<p>Thanks for reading.</p></article>"
        for seed in range(6)
    ]
    assert extract_host_texts(pages) == [make_article(seed)[1] for seed in range(6)]
    assert extract_host_texts(pages[:2]) == [
        f"{make_article(seed)[1]}\n\nThanks for reading." for seed in range(2)
    ]


def test_preserves_article_on_duplicate_and_near_duplicate_pages():
    markup, text = make_article(1)
    assert (
        extract_host_texts(
            [f"<script>{seed}</script><div>{markup}</div>" for seed in range(8)]
        )
        == [text] * 8
    )
    versions = extract_host_texts(
        [f"<div>Site</div><div>{markup}<p>Version {seed}</div>" for seed in range(8)]
    )
    assert versions == [f"{text}\n\nVersion {seed}" for seed in range(8)]


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p> a&amp;b\n\t&#233;&#x1F600; <i>i</i>t<br>x <p><b>open<p>&amp;lt;",
            "a&b é😀 it x\n\nopen\n\n&lt;",
        ),
        (
            "<script>'</p>'</script><!-- <p>no --><![oops]>one</b></div><hr>two",
            "one\n\ntwo",
        ),
        (
            "<article><header><h1>Title</h1>By me</header><p><a href=/>link</a></article>",
            "Title\n\nlink",
        ),
        (
            "<form><h1>Title</h1><ul><li>a<ul><li>b</ul><li>c</ul></form>",
            "Title\n\na\n\nb\n\nc",
        ),
        ("<pre><span class=comment># kept</span></pre>", "# kept"),
        ("<div>" * 5000 + "deep<p>down", "deep\n\ndown"),
        ("<p>1 < 2 &#" + "9" * 5000 + "; &amp" + "<a " * 50_000, "1 < 2 \ufffd &"),
    ],
    ids=[
        "references",
        "broken",
        "article header",
        "wrapping form",
        "code",
        "deep",
        "cut off",
    ],
)
def test_extracts_text_from_single_page(markup, text):
    assert extract_host_texts([markup]) == [text]


def test_malformed_html_yields_only_source_words_in_order():
    rng = random.Random(9)
    tags = "div p li ul td tr table h1 h2 a b nav article main section form pre br hr script header dd".split()

    def make_random_page():
        fragments = [
            "<{0}>",
            "<{0}>",
            "</{0}>",
            "<{0} class=ad>",
            "<{0}/>",
            " {1} ",
            " {1} ",
            "<!--",
            "-->",
        ]
        return "".join(
            rng.choice(fragments).format(rng.choice(tags), n)
            for n in range(rng.randrange(60))
        )

    for _ in range(1000):
        for text in extract_host_texts(
            [make_random_page() for _ in range(rng.randint(1, 5))]
        ):
            numbers = list(map(int, re.findall(r"\b\d+\b", text)))
            assert numbers == sorted(set(numbers)) and text == text.strip()


def test_handles_edge_case_rows(spark):
    blocks = [f"block {i}" for i in range(40_000)]
    markup = "".join(
        f"<h2>{title}</h2><p>{text}" for title, text in zip(blocks[::2], blocks[1::2])
    )
    rows = [
        (1, None, None),
        (None, "x", ""),
        (2, "http://a/", "<p>é😀"),
        (2, "http://a/", "<p>é😀"),
        (3, None, markup),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(table(spark, PAGES_SCHEMA, rows), "text", "host")
    )
    expected_texts = ["", "", "é😀", "é😀", "\n\n".join(blocks)]
    assert_same_rows(
        result_df,
        [(*row[:2], text, len(text)) for row, text in zip(rows, expected_texts)],
    )


def test_handles_empty_input(spark):
    assert extract_main_text(table(spark, PAGES_SCHEMA, [])).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_query_returns_text_blocks_of_each_article_element(spark, data_root, scale):
    def extract_article_text(markup):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.sub(
                "<b>|<br>", "", re.search("<article>(.*)</article>", markup, re.S)[1]
            ),
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    rows = spark.read.parquet(f"{data_root}/{scale}/pages.parquet").collect()
    result_df = queries.page_texts(spark, f"{data_root}/{scale}").select(
        "page_id", "text"
    )
    assert_same_rows(
        result_df, [(row.page_id, extract_article_text(row.html)) for row in rows]
    )
