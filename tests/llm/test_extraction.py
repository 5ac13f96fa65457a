"""Tests for wrapper induction and article extraction on synthetic sites."""

import re
from functools import reduce
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starwright.llm.extraction import MAX_TERMS, extract_texts, learn_wrappers
from starwright.llm.main_text import extract_main_text
from starwright.llm.markup import parse_page
from starwright.llm.queries import page_texts
from starwright.llm.wrappers import Wrapper
from tests.llm.corpora import generate_words, read_corpus_rows, add_conflicting_columns
from tests.support import create_df

PAGES_SCHEMA = "page_id bigint, url string, html string"

TEMPLATES = {
    "marked by tags": """<header><h1>Daily</h1></header><nav><ul>{menu}</ul></nav><main><article>
        <header><h1>{title}</h1></header>{body}<aside>{advert}</aside><div>Tell a friend!</div>
        </article><section id="comments">{comments}</section></main><footer>{advert}</footer>""",
    "marked by classes": """<div class="cookieNotice">We use cookies</div><ul>{menu}</ul>
        <div class="wrap has-sidebar"><div class="post"><h1>{title}</h1><div class="entry">{body}
        <div class="ad-slot">{advert}</div></div></div><div class="sidebar"><p>{advert}</p></div>
        </div><div class="comment-list">{comments}</div><form><p>Mail: <input></p></form>""",
    "unmarked boxes": """<div>Welcome to our little site</div><div><ul>{menu}</ul></div>
        <div>{advert}</div><div><h1>{title}</h1>{body}</div><div><h3>Opinions</h3>{comments}</div>
        <div>All rights reserved</div>""",
    "meaningless classes": """<div class="c1"><div class="c2">{advert}</div><div class="c3">
        <h2>{title}</h2>{body}<div class="c4">Read us every day</div></div>
        <div class="c5">{comments}</div><div class="c6"><ul>{menu}</ul></div></div>""",
    "a table in a form": """<form><table><tr><td><ul>{menu}</ul><td><h1>{title}</h1>{body}
        <tr><td>Imprint and contact</table></form>""",
    "a layout table": """<table><tr><td>{advert}<tr><td>{advert}<td><h2>{title}</h2>{body}
        <td><p>{advert}<tr><td>{advert}</table>""",
    "comments inside the article": """<article><h1>{title}</h1>{body}
        <section><article>{comments}</article></section></article><div>{advert}</div>""",
}


def generate_page(template: str, seed: int) -> tuple[str, str]:
    """Return a page's HTML and article text. For seed 0, the comments are longer than the article."""

    def generate_text(part: int, count: int) -> str:
        return " ".join(generate_words(seed * 100 + part, count))

    paragraphs = [
        generate_text(part, 60 if seed else 5) for part in range(1, 2 + seed % 4)
    ]
    comments = (
        f"<div><h4>{generate_text(n, 2)}</h4><p>{generate_text(n, 20)}</p></div>"
        for n in range(10, 13)
    )
    html = template.format(
        title=generate_text(0, 6),
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        menu="".join(
            f'<li><a href="/{word}">{word}</a>'
            for word in generate_words(seed, 3 + seed % 3)
        ),
        advert=generate_text(20, 12),
        comments="".join(list(comments)[seed % 4 :]),
    )
    return html, "\n".join([generate_text(0, 6), *paragraphs])


def build_wrapper(*pages: str) -> Wrapper:
    return reduce(
        Wrapper.merged, (Wrapper.of_page(parse_page(page)[0]) for page in pages)
    )


def test_mismatches_become_slots_optionals_and_repeats():
    wrapper = build_wrapper(
        "<h1>Books</h1><h2>Ann</h2><dl><dt>One<dd>1</dl><ul><li>a</ul>",
        "<h1>Books</h1><h2>Bo</h2><p>New!</p><dl><dt>Two<dd>2<dt>Six<dd>6</dl><ul><li>b<li>c</ul>",
    )
    assert str(wrapper.root) == (
        "html[h1[#constant] h2[#slot] p[#constant]? dl[(dt[#slot] dd[#slot])+] ul[li[#slot]+]]"
    )
    assert str(Wrapper.from_json(wrapper.to_json()).root) == str(wrapper.root)


@pytest.mark.parametrize("template", TEMPLATES)
def test_extracts_articles_with_site_wrapper(template):
    pages, articles = zip(
        *(generate_page(TEMPLATES[template], n) for n in range(12)), strict=True
    )
    wrapper = build_wrapper(*pages)
    assert tuple(extract_main_text(page, wrapper) for page in pages) == articles


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("just text, 1 < 2", "just text, 1 < 2"),
        ("<nav>Home</nav><footer>Bye</footer>", ""),
        (
            "<p>a &amp;lt; b&#33; &eacute;\n\t x</p><p> </p><P>o<b>n</b>e",
            "a &lt; b! é x\none",
        ),
        (
            '<script>s="</p>"</script><style>p{}</style><!-- <p>no</p> --><p title="a>b">yes',
            "yes",
        ),
        (
            "<article><p><b>one<br><p>two<span hidden>no</span>!</article></div>end",
            "one\ntwo!",
        ),
        (
            "<article><p>Press <button>here</button>on</p><table><tr><td>a<td>b",
            "Press on\na\nb",
        ),
        (
            "<main><h1>a</h1><section><p>bbbb</section><section><h2>c</h2></section>",
            "a\nbbbb\nc",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>cut off <a href=", "cut off"),
    ],
)
def test_extracts_edge_case_pages_without_wrapper(html, text):
    assert extract_main_text(html) == text


def test_keeps_article_duplicated_on_every_page():
    page = "<div>Advert {}</div><article><h1>Title</h1><p>The one and only article</p></article>"
    wrapper = build_wrapper(*map(page.format, range(9)))
    assert (
        extract_main_text(page.format(0), wrapper) == "Title\nThe one and only article"
    )


@pytest.mark.parametrize("box", ["article", "div"])
def test_keeps_shared_headings_only_for_article_content(box):
    template = f"""<h2>Daily</h2><{box}><h1>{{0}}</h1><h2>Method</h2><p>{{1}}</p>
        <table><tr><th>Item<th>Amount<tr><td>{{2}}<td>{{3}}</table>
        <h3>Opinions</h3><div class="comments"><p>{{4}}</div></{box}>"""
    texts = [
        [" ".join(generate_words(10 * page + part, 9)) for part in range(5)]
        for page in range(8)
    ]
    pages = [template.format(*parts) for parts in texts]
    title, method, item, amount, _ = texts[0]
    expected = [title, "Method", method, "Item", "Amount", item, amount]
    assert extract_main_text(pages[0], build_wrapper(*pages)).splitlines() == expected


HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <ul> </ul> <h1> <article> <td> <br> <!-- <nav> one two &".split()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_alignment_assigns_one_slot_per_block_in_malformed_html(pages):
    tree, blocks = parse_page(pages[0])
    aligned = build_wrapper(*pages).merged(Wrapper.of_page(tree, track_blocks=True))
    block_indices = [
        index for term in aligned.root.walk() if term.slot for index in term.slot.blocks
    ]
    assert sorted(block_indices) == list(range(len(blocks)))
    assert set(extract_main_text(pages[0], build_wrapper(*pages)).splitlines()) <= {
        b.text for b in blocks
    }


def test_learns_wrappers_per_host_and_preserves_edge_case_rows(either_plan):
    rows, expected_texts = [], []
    for site, template in enumerate(TEMPLATES.values()):
        for seed in range(60 if site == 0 else 8):
            html, article = generate_page(template, seed)
            rows.append((len(rows), f"https://SITE{site}.example/{seed}", html))
            expected_texts.append(article)
    paragraphs = [f"paragraph {number}" for number in range(30_000)]
    rows += [
        (900, None, "<p>no host"),
        (901, "https://site0.example", None),
        (None, "x", "<p>x"),
    ]
    rows += [
        (902, "https://long.example", "<p>".join(["<article>", *paragraphs])),
        rows[0],
    ]
    expected_texts += ["no host", "", "x", "\n".join(paragraphs), expected_texts[0]]
    pages_df = add_conflicting_columns(
        create_df(either_plan, PAGES_SCHEMA, rows)
    ).repartition(3)
    actual = extract_texts(pages_df, learn_wrappers(pages_df)).collect()
    expected = [
        (*row[:2], text) for row, text in zip(rows, expected_texts, strict=True)
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def class_name(number: int) -> str:
    return "x" + "".join(chr(ord("a") + int(digit)) for digit in str(number))


def generate_page_with_containers(
    seed: int, template_id: int, container_ids: range
) -> tuple[str, str]:
    """Return a page's HTML and article text, wrapping each paragraph in a div with its own class."""
    title = f"Title {seed}"
    texts = [f"Paragraph {i} of article {seed}" for i in container_ids]
    body = "".join(
        map('<div class="{}"><p>{}</div>'.format, map(class_name, container_ids), texts)
    )
    article = f"<article><h1>{title}</h1>{body}<div>Tell {template_id} friends!</div></article>"
    return f'<div class="{class_name(template_id)}">{article}</div>', "\n".join(
        [title, *texts]
    )


LARGE_SITES = {
    "templates": [
        generate_page_with_containers(n, n % 30, range(15)) for n in range(150)
    ],
    "layouts": [
        generate_page_with_containers(n, 0, range(4 * n, 4 * n + 4)) for n in range(120)
    ],
    "templates-and-layouts": [
        generate_page_with_containers(n, n % 9, range(8 * n, 8 * n + 8))
        for n in range(54)
    ],
    "long-pages": [generate_page_with_containers(n, 0, range(400)) for n in range(5)],
}


@pytest.mark.parametrize("partitions", [1, 7])
def test_removes_boilerplate_for_hosts_exceeding_max_terms(either_plan, partitions):
    for site in LARGE_SITES.values():
        assert (
            len(list(build_wrapper(*(html for html, _ in site)).root.walk()))
            > MAX_TERMS
        )
    sites = {
        **LARGE_SITES,
        "small": [generate_page_with_containers(n, 0, range(3)) for n in range(5)],
    }
    site_pages = [(name, *page) for name, site in sites.items() for page in site]
    rows = [
        (n, f"https://{name}.example/{n}", html)
        for n, (name, html, _) in enumerate(site_pages)
    ]
    rows.append((len(rows), "https://layouts.example", None))
    pages_df = add_conflicting_columns(
        create_df(either_plan, PAGES_SCHEMA, rows)
    ).repartition(partitions)
    wrappers_df = learn_wrappers(pages_df)
    actual = sorted(extract_texts(pages_df, wrappers_df).collect())
    assert [row.text for row in actual] == [
        *(article for _, _, article in site_pages),
        "",
    ]
    top_level_wrappers = wrappers_df.filter(
        "key = host OR contains(key, '//')"
    ).collect()
    assert sum(
        Wrapper.from_json(row.wrapper).pages for row in top_level_wrappers
    ) == len(site_pages)


def test_empty_table(spark):
    pages_df = create_df(spark, PAGES_SCHEMA, [])
    assert extract_texts(pages_df, learn_wrappers(pages_df)).isEmpty()


def test_query_matches_article_element_text(spark, medium_sources):
    def extract_article(html: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    pages = read_corpus_rows(medium_sources, "pages", "page_id", "url", "html")
    expected = {
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in pages
    }
    assert set(map(tuple, page_texts(spark, medium_sources).collect())) == expected
