"""Tests for main-text extraction from HTML. All pages and hosts are synthetic."""

from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from taxaledger.llm.html_extraction import extract_main_text, find_consensus_paths
from taxaledger.llm.html_page import Page
from tests.compare import assert_rows
from tests.llm.corpora import random_words, with_colliding_columns
from tests.tables import make_df

STORY, MORE, NOISE = (
    " ".join(random_words(seed, words)) for seed, words in [(1, 40), (2, 40), (3, 300)]
)


def pages(spark, rows):
    schema = "page_id bigint, url string, html string"
    return with_colliding_columns(make_df(spark, schema, rows)).repartition(3)


def own_text(html):
    page = Page(html)
    return page.text(page.at(page.best_paths()))


def make_templated_page(page_id, article, sidebar=MORE):
    """Build a page whose class names do not distinguish content from boilerplate."""
    return f"<div class=w><div class='p{page_id} k'><p>{article}</div><div class=z>{sidebar}</div></div>"


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<h1>A &amp; B</h1><p>x\n  <b>y</b>z&#233;<br>w<p>v", "A & B\n\nx yzé w\n\nv"),
        (
            "<main><p>a<div><a>x</a> | <a>y</a> | <a>z</a></div><p><a>b</a></main>",
            "a\n\nb",
        ),
        (
            "<h2 id=related-work>a</h2><pre>b <span class=comment># c</span></pre>",
            "a\n\nb # c",
        ),
        (
            f"<div class=a><h1>T</h1>{STORY}</div><div>{f'<div>{MORE}</div>' * 2}",
            f"T\n\n{STORY}",
        ),
        (
            "<title>t</title><style>p{}</style><script>a='</p>'</script><!-- <p>c -->text",
            "text",
        ),
        ("<article><p><b>open<p>next</article><footer>foot", "open\n\nnext"),
        (
            "<main><ul><li>one<li>two <a href=x>link</a> here</ul></main>",
            "one\n\ntwo link here",
        ),
        (
            f"<article><p>a</p><div class='ad-slot'>{NOISE}</div><p>b</p></article>",
            "a\n\nb",
        ),
        (
            f"<div><p>a<span hidden>{NOISE}</span><form><p>{NOISE}</form><p>b</div>",
            "a\n\nb",
        ),
        (
            f"<div id=post>{STORY}</div><div id=comments><div><p>{NOISE}</div></div>",
            STORY,
        ),
        (
            f"<div class='page has-sidebar'><p>{STORY}<aside>{NOISE}</aside></div>",
            STORY,
        ),
        (f"<form><nav><a>{NOISE}</a></nav><div><p>{STORY}</p></div></form>", STORY),
        (f"<div><a href=x>{NOISE}</a></div><div>{STORY}</div>", STORY),
        (
            f"<div><section>{STORY}</section><section>{MORE}</section></div>",
            f"{STORY}\n\n{MORE}",
        ),
        (
            f"<header>Site</header><article><header><h1>T</h1></header>{STORY}",
            f"T\n\n{STORY}",
        ),
        (f"<table><tr><td class=menu>{NOISE}<td><p>{STORY}</table>", STORY),
        ("<div>" * 5_000 + "deep", "deep"),
        ("<nav>menu</nav><footer>foot</footer>", ""),
    ],
    ids=lambda value: value[:24],
)
def test_extracts_main_text_from_single_page(html, expected):
    assert own_text(html) == expected


ONE = "Otters are back on the upper river."
TWO = "Wardens counted nine of them in March."
BODY = f"<p>{ONE}</p><p>{TWO}</p>"


@pytest.mark.parametrize("title", ["", "Otters"])
@pytest.mark.parametrize(
    "wrapper",
    [
        "<article class='post comments-open'>{}{}</article>",
        "<div class='content-sidebar-wrap'>{}{}</div>",
        "<form action=/>{}{}<input type=hidden></form>",
        "<main>{}<div class='elementor-widget'>{}</div></main>",
        "<main>{}<div class='widget'>{}</div></main>",
        "<div class=post>{}<div class=entry-content>{}</div></div>",
        "<div><header>{}</header><div class=row><div class=text>{}</div></div></div>",
    ],
)
def test_extracts_article_regardless_of_wrapper(wrapper, title):
    article = wrapper.format(title and f"<h1>{title}</h1>", BODY)
    html = f"<header><h1>Site</h1></header><div class=ad>Buy boots now</div>{article}<footer>Foot"
    assert own_text(html) == "\n\n".join(filter(None, [title, ONE, TWO]))


def make_dated_comment(comment):
    return f"<div><p><time>May 1</time></p><p>{comment}</p></div>"


@pytest.mark.parametrize(
    ("inside", "kept"),
    [
        ("<header><h2>Later</h2><p>A lead.</p></header>", ["Later", "A lead."]),
        (
            "<section id=related-work><h2>Others</h2><p>Saw few.</section>",
            ["Others", "Saw few."],
        ),
        (f"<ul>{'<li><a href=x>Source</a>' * 7}</ul>", ["Source"] * 7),
        (
            "<p>Up <span class=market-share>41 percent</span> now.",
            ["Up 41 percent now."],
        ),
        (
            "<p>A <span class=share>fair</span> one.<p><a class=share>Tweet</a>",
            ["A fair one."],
        ),
        ("<div class=related-reads><a href=x>More on voles</a></div>", []),
        ("<div class=cookie-law-info>We count visits. <button>Fine</button></div>", []),
        (
            f"<section class=discussion><h2>Talk</h2>{make_dated_comment('Nice!')}{make_dated_comment('No.')}</section>",
            [],
        ),
    ],
    ids=lambda value: str(value)[:24],
)
def test_removes_only_clear_boilerplate_inside_article(inside, kept):
    html = f"<article><h1>Otters</h1>{BODY}{inside}</article>"
    assert own_text(html) == "\n\n".join(["Otters", ONE, TWO, *kept])


def test_includes_sibling_title_lead_and_continuation():
    parts = f"<div class=story-top>{STORY}</div><div class=z>Box</div><div class=story-rest>{BODY}"
    html = f"<div><h1>Otters</h1><p class=lead>A lead.</p>{parts}"
    assert own_text(html) == "\n\n".join(["Otters", "A lead.", STORY, ONE, TWO])


def test_removes_host_wide_boilerplate_regardless_of_class_name(spark):
    alert = "Our shop is closed."
    comment_prompt = "Be the first to speak."

    def make_page(article):
        content = f"<p>{article}<p>{ONE}<section id=notes><h2 class=small>Notes</h2>{article}!</section>"
        return f"<article><div class=alert>{alert}</div>{content}<section class=discussion><p>{comment_prompt}"

    articles = [" ".join(random_words(seed, 30)) for seed in range(8)]
    rows = [
        (n, "//a.example/", make_page(article)) for n, article in enumerate(articles)
    ]
    rows += [(9, "//copies.example/", make_page("Same"))] * 5
    expected = [
        (n, f"{article}\n\n{ONE}\n\nNotes\n\n{article}!")
        for n, article in enumerate(articles)
    ]
    expected += [
        (9, "\n\n".join([alert, "Same", ONE, "Notes", "Same!", comment_prompt]))
    ] * 5
    assert_rows(
        extract_main_text(pages(spark, rows)).select("page_id", "text"), expected
    )


def test_matches_reference_vote_for_hosts_with_two_templates(spark):
    """Each page has two divs with uninformative class names, so its best container is the longer one."""
    layouts = {"two.example": ["ab"] * 6 + ["cd"] * 4 + ["ba", "dc"]}
    layouts["tie.example"] = ["yx", "xy"] * 2
    page_contents = [
        (
            host,
            {
                name: " ".join(random_words(10 * n + i, 90 - 70 * i))
                for i, name in enumerate(names)
            },
        )
        for host in layouts
        for n, names in enumerate(layouts[host])
    ]
    votes = defaultdict(lambda: defaultdict(set))
    for host, texts in page_contents:
        best_class = max(texts, key=lambda name: len(texts[name]))
        votes[host][best_class].add(texts[best_class])

    rows, expected = [], []
    for n, (host, texts) in enumerate(page_contents):
        ranked = sorted(
            (-len(distinct_texts), name) for name, distinct_texts in votes[host].items()
        )
        consensus = [
            name for count, name in ranked if -count >= max(2, 0.2 * len(layouts[host]))
        ]
        expected.append((n, next(texts[name] for name in consensus if name in texts)))
        html = "".join(
            f"<div class={name}>{texts[name]}</div>" for name in sorted(texts)
        )
        rows.append((n, f"https://{host}/", html))
    assert sum(len(text.split()) == 20 for _, text in expected) == 4
    assert_rows(
        extract_main_text(pages(spark, rows)).select("page_id", "text"), expected
    )


MARKUP_FRAGMENTS = (
    "< > </ <! <![ <? <!-- --> & &# &#x ; = ' x 9 <p> </p> <div </div> <a> </a>".split()
)
MARKUP_FRAGMENTS += [" ", "<li>", "<nav>", "<article>", "<header>", "<h1>"]


@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)).map("".join))
def test_malformed_html_yields_whitespace_normalised_blocks(html):
    assert all(
        block == " ".join(block.split()) for block in own_text(html).split("\n\n")
    )


def test_host_consensus_selects_article_over_longer_sidebar(spark, as_if_large):
    articles = [" ".join(random_words(seed, 200)) for seed in range(10, 16)] + [
        "Brief."
    ] * 30
    rows = [
        (n, f"https://www.A.example/{n}", make_templated_page(n, text))
        for n, text in enumerate(articles)
    ]
    rows += [
        (50, "http://a.example:80/other", f"<main>{STORY}</main>"),
        (51, "https://b.example/", make_templated_page(1, "Brief.")),
    ]
    assert_rows(
        find_consensus_paths(pages(spark, rows)),
        [("a.example", 37, ("body>div.w>div.k",), None)],
    )
    expected = [(n, article, True) for n, article in enumerate(articles)]
    result_df = extract_main_text(pages(spark, rows)).select(
        "page_id", "text", "by_consensus"
    )
    assert_rows(result_df, [*expected, (50, STORY, False), (51, MORE, False)])


def test_handles_edge_case_rows(spark):
    url = "https://a.example/"
    long_text = "\n\n".join([STORY] * 10_000)
    rows = [
        (1, url, None),
        (2, url, ""),
        (3, None, "<p>😀"),
        (3, None, "<p>😀"),
        (None, "no url", "plain"),
        (4, url, f"<article>{f'<p>{STORY}' * 10_000}"),
        (5, url, "<p>&#" + "9" * 5_000 + ";"),
    ]
    expected = [
        (1, url, "", 0),
        (2, url, "", 0),
        (3, None, "😀", 1),
        (3, None, "😀", 1),
    ]
    expected += [
        (None, "no url", "plain", 5),
        (4, url, long_text, len(long_text)),
        (5, url, "�", 1),
    ]
    result_df = extract_main_text(pages(spark, rows))
    assert_rows(result_df.select("page_id", "url", "text", "n_chars"), expected)
    assert extract_main_text(pages(spark, [])).count() == 0
