"""Tests for main text extraction. All pages are synthetic, and some are intentionally malformed."""

import html
import re
from collections import defaultdict

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import make_pages_df, generate_text
from touchcredit.llm import queries
from touchcredit.llm.extraction import (
    BIN_BYTES,
    TemplateCriteria,
    extract_main_text,
    find_repeated_suffixes,
)
from touchcredit.llm.markup import FURNITURE, parse_blocks


@pytest.mark.parametrize("depth", [1, 3, 8])
def test_suffix_intervals_match_brute_force(depth):
    tokens = np.random.default_rng(0).integers(2, size=300)
    starts_by_ngram = defaultdict(list)
    for start in range(len(tokens) - depth + 1):
        starts_by_ngram[tuple(tokens[start : start + depth])].append(start)
    suffixes, intervals = find_repeated_suffixes(tokens, depth)
    actual = [
        sorted(suffixes[intervals == interval])
        for interval in range(intervals.max() + 1)
    ]
    assert actual == [
        starts for _, starts in sorted(starts_by_ngram.items()) if len(starts) > 1
    ]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a <b>bo</b>ld\n\t&amp;lt; &#x41;&eacute;<p>1 < 2<br>three",
            ["a bold &lt; Aé", "1 < 2", "three"],
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!--<p>c--><p title='a>b'>text<!-- open",
            ["text"],
        ),
        (
            "<header>s</header><article><header><h1>Title</header>body<footer>f</footer></article>x",
            ["Title", "body"],
        ),
        (
            "<main>text<div id=comments><article>first!</article></div><form><label>Name</form></main>",
            ["text"],
        ),
        (
            "<div class='page has-sidebar'><div class=post-body>text</div><div class=sideBar>more</div></div>",
            ["text"],
        ),
        (
            "<div><a href=/>Home</a> <a href=/a>About us</a></div><p>see <a href=x>this</a> page",
            ["see this page"],
        ),
        (
            "<p>shown <span hidden>not</span>here<div style='display: none'>no</div>",
            ["shown here"],
        ),
        (
            "<main><div class=site-header>s</div><p class=post-header>Title<p class=ad-header>buy</main>",
            ["Title"],
        ),
        (
            "<div id=a><h1>Title</h1><p>one<p>two</div><div id=a>on</div><div id=b>reply",
            ["Title", "one", "two", "on"],
        ),
        (
            "<form><nav>menu</nav><article><ul><li>one<li>two</ul></article></form>",
            ["one", "two"],
        ),
        (
            "<div>" * 20_000 + "deep &#" + "9" * 5000 + "; </i></table><a href='cut",
            ["deep \ufffd"],
        ),
    ],
    ids=range(11),
)
def test_parses_blocks_and_flags_boilerplate(page, expected):
    assert [
        block.text for block in parse_blocks(page) if block.region != FURNITURE
    ] == expected


@pytest.mark.parametrize(
    "frame",
    [
        "<div class='layout sidebar-right'><article>{}</article><div class=sidebar>more</div></div>",
        "<div class=nav-push><div class=side-by-side><div class=post>{}</div><div id=comments>hi</div></div></div>",
        "<body><header>Site<nav>menu</nav><article>{}</article><footer>legal</footer></body>",
        "<div class='post comments-open'>{}</div>",
        "<article class=social-story>{}<div class=share>like</div></article>",
        "<form><div id=menu>menu</div><div id=content>{}<form>Name</form></div></form>",
    ],
)
def test_keeps_article_inside_boilerplate_like_wrapper(frame):
    page = frame.format(
        "<header><h1>Title</h1></header><p>First part<h2 id=related-work>Related work</h2>"
    )
    content_texts = [
        block.text for block in parse_blocks(page) if block.region != FURNITURE
    ]
    assert content_texts == ["Title", "First part", "Related work"]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<aside><article><h1>Teaser</h1>Read on</article></aside>", []),
        ("<div class=main-header><h1>Site</h1><p>Our motto</div>", []),
        ("<div hidden><article><h1>Draft</h1>Not yet</article></div>", []),
        (
            "<section id=comments><article><h4>A reader</h4>A long reply</article></section>",
            [],
        ),
        (
            "<article><h1>Own</h1></article><div class=related><article><h1>A far longer teaser</article></div>",
            ["Own"],
        ),
    ],
)
def test_flags_boilerplate_containing_headline_or_article(page, expected):
    assert [
        block.text for block in parse_blocks(page) if block.region != FURNITURE
    ] == expected


@pytest.mark.parametrize("bin_bytes", [BIN_BYTES, 20_000])
def test_removes_unmarked_template_regardless_of_bin_size(spark, bin_bytes):
    template_text, rows, expected = generate_text(-1, 15), [], []
    for page_id in range(240):
        article = [generate_text(page_id, 5), generate_text(page_id + 1000, 40)]
        blocks = [
            "Welcome",
            generate_text(-2 - page_id % 3 - 5000, 12),
            article[0],
            f"{article[1]} {template_text}",
        ]
        blocks.append(f"{generate_text(7000, 9)} day{page_id} {generate_text(7001, 9)}")
        rows.append(
            (
                page_id,
                f"http://big.test/{page_id}",
                "".join(f"<div>{block}</div>" for block in blocks),
            )
        )
        expected.append((page_id, "\n".join(article)))
    rows += [(240 + n, "http://big.test/copy", rows[0][2]) for n in range(120)]
    expected += [(240 + n, expected[0][1]) for n in range(120)]
    rows.append((999, "http://other.test/", f"<div>{template_text}</div>"))
    extracted_df = extract_main_text(make_pages_df(spark, rows), bin_bytes=bin_bytes)
    assert_same_rows(
        extracted_df.select("page_id", "text"), [*expected, (999, template_text)]
    )


@pytest.mark.parametrize(
    "wall", ["<div>Please sign in</div>", "<div data-visit={}>Please sign in</div>"]
)
def test_duplicate_pages_do_not_mask_infrequent_template(spark, wall):
    template_text = generate_text(500, 15)
    articles = [generate_text(n, 30) for n in range(10)]
    bodies = [
        f"<div>{article}</div>" + f"<div>{template_text}</div>" * (n < 3)
        for n, article in enumerate(articles)
    ]
    bodies += [wall.format(n) for n in range(4000)]
    pages_df = make_pages_df(
        spark, [(n, f"http://a.test/{n}", body) for n, body in enumerate(bodies)]
    )
    single_bin_rows, multi_bin_rows = (
        extract_main_text(pages_df, bin_bytes=size).collect()
        for size in (BIN_BYTES, 12_000)
    )
    assert_same_rows(multi_bin_rows, single_bin_rows)
    assert_same_rows(
        [(row.page_id, row.text) for row in multi_bin_rows],
        enumerate(articles + ["Please sign in"] * 4000),
    )


def test_detects_template_when_its_pages_are_in_different_bins(spark):
    articles = [generate_text(n, 30) for n in range(300)]
    rows = [
        (n, "http://a.test/", f"<p>{article}<p>{generate_text(1000 + n // 3, 12)}")
        for n, article in enumerate(articles)
    ]
    extracted_df = extract_main_text(
        make_pages_df(spark, rows), TemplateCriteria(share=0.01), bin_bytes=12_000
    )
    assert_same_rows(extracted_df.select("page_id", "text"), enumerate(articles))


def test_removes_only_sitewide_text_inside_articles(spark):
    quote = generate_text(500, 60)
    sitewide_text = generate_text(501, 10)
    bodies = [[generate_text(n, 30), *[quote] * (n % 3 == 0)] for n in range(30)]
    rows = [
        (
            n,
            "http://a.test/",
            f"<article>{'<p>'.join(body)}<p>{sitewide_text}</article>",
        )
        for n, body in enumerate(bodies)
    ]
    rows += [
        (n, "http://b.test/", f"<aside>{n}</aside><article>{quote}</article>")
        for n in range(30, 40)
    ]
    expected = enumerate(map("\n".join, bodies + [[quote]] * 10))
    assert_same_rows(
        extract_main_text(make_pages_df(spark, rows)).select("page_id", "text"),
        expected,
    )


@pytest.mark.parametrize("frame", ["<article>{}</article>", "<div>{}</div>"])
def test_removes_short_span_only_when_surrounded_by_template(spark, frame):
    template_a = generate_text(500, 12)
    template_b = generate_text(501, 9)
    rows = []
    expected = []
    for n in range(12):
        body = generate_text(n, 30)
        prefix = f"Match{n} was won{n}."
        suffix = f"Team{n} went home{n}."
        blocks = [
            f"{prefix} {template_a}",
            f"{template_a} {suffix}",
            f"{prefix} {template_a} day{n} {template_b} {suffix}",
        ]
        blocks.append(f"{body} end{n} {template_a} {suffix}")
        rows.append((n, "http://a.test/", frame.format("<p>".join(blocks))))
        expected.append(
            (
                n,
                "\n".join(
                    [prefix, suffix, f"{prefix} {suffix}", f"{body} end{n} {suffix}"]
                ),
            )
        )
    assert_same_rows(
        extract_main_text(make_pages_df(spark, rows)).select("page_id", "text"),
        expected,
    )


def test_near_duplicate_pages_keep_shared_body(spark):
    bodies = [
        f"{generate_text(500, 40)} version{n}" if n < 3 else generate_text(n, 30)
        for n in range(12)
    ]
    rows = [
        (n, "http://a.test/", f"<div>{body}</div>") for n, body in enumerate(bodies)
    ]
    assert_same_rows(
        extract_main_text(make_pages_df(spark, rows)).select("page_id", "text"),
        enumerate(bodies),
    )


@pytest.mark.parametrize("count", [0, 1, 7])
def test_handles_edge_case_pages(spark, count):
    long_text = generate_text(0, 200_000)
    cases = [
        (1, "http://a.test/", None, ""),
        (2, None, "", ""),
        (None, None, "<p>a<p>b", "a\nb"),
    ]
    cases += [(3, "?", "<p>a<p>c", "a\nc")]
    cases += [(4, "http://a.test/", "twice", "twice")] * 2 + [
        (5, "http://a.test/", f"<p>{long_text}", long_text)
    ]
    extracted_df = extract_main_text(
        make_pages_df(spark, [case[:3] for case in cases[:count]])
    )
    assert_same_rows(
        extracted_df.select("page_id", "url", "text"),
        [(*case[:2], case[3]) for case in cases[:count]],
    )


def test_query_extracts_articles_with_single_shuffle(spark, small, capsys):
    def extract_article(page):
        inner_html = re.search("(?s)<article>(.*?)</article>", page)[1].replace(
            "<b>", ""
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<[^>]*>", inner_html)
                ),
            )
        )

    result_df = queries.main_text(spark, small)
    rows = result_df.collect()
    pages = queries.read(spark, small, "pages").collect()
    assert_same_rows(
        [row[:4] for row in rows],
        [(*page[:2], text := extract_article(page.html), len(text)) for page in pages],
    )
    assert sum(row.n_template_words for row in rows) > 0
    result_df.explain()
    final_plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert (
        final_plan.count("MapInArrow") == 1
        and final_plan.count("ReusedExchange [host") == 2
    )
