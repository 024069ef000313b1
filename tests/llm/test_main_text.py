"""Tests for per-page and consensus main text extraction on synthetic pages, including malformed HTML."""

import random
import re
from collections import Counter
from html import unescape
from itertools import count, permutations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from kinemill.llm import jobs
from kinemill.llm.main_text import ballot_of, main_text
from kinemill.operators.joins import BROADCAST_BYTES_SETTING
from tests.comparing import assert_same_rows, to_records
from tests.llm.made_up import generate_text, read_table_rows, write_tables

ARTICLE_TEXT = generate_text(60, 0).replace("\n", " ")
HEADER_HTML = "<title>Title</title><header><h1>Site</h1></header>"
BOILERPLATE_HTML = """
    <nav><ul><li><a href=/>Home<li><a href='/a>b'>About</ul></nav>
    <div id=cookieNotice>We use cookies</div><aside>Popular</aside><form>Sign up<input></form>
    <div class="col ad-slot">Buy</div><div role=navigation>More</div><p hidden>Secret</p>
    <script>var end = "</p></article>";</script><style>p {}</style><!-- <p>note</p> -->
    <section class=comments><article><p>First!</p></article></section><footer>Imprint</footer>"""


def make_page(
    page_id, article_text, teasers="", host="news.example.org", frame="entry"
):
    html = f"""<body><div class="wrap"><div class="{frame} post-{page_id}"><p>{article_text}</div>
               <div class="box"><p>{teasers}</p></div></div>"""
    return {"page_id": page_id, "url": f"https://{host}/{page_id}", "html": html}


def make_page_with_blocks(page_id, host, **text_by_class):
    """Build a page with a single-paragraph div per keyword argument, using the keyword as its CSS class."""
    html = "".join(
        f"<div class={css_class}><p>{text}</p></div>"
        for css_class, text in text_by_class.items()
    )
    return {
        "page_id": page_id,
        "url": f"https://{host}.example.org/{page_id}",
        "html": html,
    }


def run_extraction(spark, data_dir, pages):
    records = to_records(jobs.page_texts(spark, write_tables(data_dir, pages=pages)))
    return {row["page_id"]: row["text"] for row in records}


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            f"{HEADER_HTML}{BOILERPLATE_HTML}<article><p>Brief{BOILERPLATE_HTML}</article>",
            "Brief",
        ),
        (
            f"<div><div class=post><h1>Head</h1><div><p>{ARTICLE_TEXT}</div></div><p>Bye",
            f"Head\n{ARTICLE_TEXT}",
        ),
        (
            "<article><header><h1>Head</h1>by X</header><div><p>Longer body",
            "Head\nLonger body",
        ),
        (
            "<P> a \n\t b&nbsp;<B>c<BR><p>d&amp;e &#8364;&#x41; &lt;p&gt;</p>",
            "a b c\nd&e €A <p>",
        ),
        (
            "<p>un<i>break</i>able <a href=x>link</a> 1 < 2 &am",
            "unbreakable link 1 < 2 &am",
        ),
        (
            "<main><ul><li class=ad>Buy<li>one<li>two</ul><table><tr><td>a<td>b",
            "one\ntwo\na\nb",
        ),
        ("<div class='page has-sidebar'><p>Kept</p><div class=sidebar>Gone", "Kept"),
        (
            f"<div class=a><p><a href=1>{ARTICLE_TEXT}</a></div><div class=b>Few words</div>",
            "Few words",
        ),
        (
            f"<h1>Site</h1><div>Top</div><div><p>{ARTICLE_TEXT}</div><div>Bottom</div>",
            ARTICLE_TEXT,
        ),
        (
            f"<div class=c1>Top</div><div class=c2>{ARTICLE_TEXT}</div><div class=c2>On",
            f"{ARTICLE_TEXT}\nOn",
        ),
        (
            f"<div class=col-3>Aside</div><div class=col-9>{ARTICLE_TEXT}</div>",
            ARTICLE_TEXT,
        ),
        (
            "<ul><li><a href=1>Home</a><li><a href=2>News</a></ul><p>Bare text",
            "Bare text",
        ),
        (
            "<form><div class=ad>Buy<article><h1>Head</h1><p>Text<form>Vote",
            "Head\nText",
        ),
        ("<pre>x = 1 <span class=comment># one</span></pre>", "x = 1 # one"),
        (
            "</div></p>stray</b> ends<svg/> here<!-- never closed <p>lost",
            "stray ends here",
        ),
        ("plain text<a href='", "plain text"),
        ("<nav>only a menu</nav>", ""),
        ("", ""),
    ],
    ids=count(),
)
def test_extracts_main_text_from_single_page(html, text):
    assert main_text(html)[0] == text


@pytest.mark.parametrize(
    "frame",
    [
        "<article class='post comments-open'>{}</article>",
        "<div class=content-sidebar-wrap><div class=post>{}</div><div class=sidebar>Tags</div>",
        "<div class=content-sidebar-wrap>{}</div><div>Imprint</div>",
        "<div class=sidebar-right><div>{}</div></div><div>Imprint</div>",
        "<article><div class=builder-widget-container>{}</div></article>",
        "<form id=page>{}<button>Send</button></form>",
        "<div class=post>{}</div><div id=comments><div><p>" + "Chat. " * 5_000,
        "<aside><article><h1>Teaser</h1><p>"
        + "Read on. " * 500
        + "</aside><main>{}</main>",
    ],
    ids=count(),
)
def test_preserves_article_inside_boilerplate_like_wrapper(frame):
    assert main_text(frame.format(f"<p>{ARTICLE_TEXT}</p>")).text == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<section id=related-work><h2>Related work</h2><p>Much</section>",
            "Related work\nMuch",
        ),
        ("<section id=navigation><p>By the stars</section>", "By the stars"),
        ("<section id=cookie-recipes><ul><li>Flour</ul></section>", "Flour"),
        (
            "<h2 id=binary-search>Binary search</h2><h2 id=ads>Ads</h2>",
            "Binary search\nAds",
        ),
        ("<ul><li><a href=1>A paper</a><li>A book</ul>", "A paper\nA book"),
        ("<table><tr><td><a href=1>Tin</a><td class=share-price>7</table>", "Tin\n7"),
        (
            "<header><p>A lead</p><div>Its end.</div><time>May 1</time></header>",
            "A lead\nIts end.",
        ),
        ("<p>An <svg><g><path d=m0/></g></svg> icon</p>", "An icon"),
        ("<p>Find <span class=search-term>this</span></p>", "Find this"),
        (f"<p>&#{'9' * 5_000};&#{'0' * 5_000}65;&#x{'f' * 5_000};", "\ufffdA\ufffd"),
    ],
    ids=count(),
)
def test_preserves_all_article_content(html, text):
    for opening_tag in ("<article>", "<div class=post>", "<div role=main>"):
        assert (
            main_text(f"{opening_tag}<p>{ARTICLE_TEXT}</p>{html}").text
            == f"{ARTICLE_TEXT}\n{text}"
        )
        assert (
            main_text(f"{opening_tag}{html}<p>{ARTICLE_TEXT}</p>").text
            == f"{text}\n{ARTICLE_TEXT}"
        )


@pytest.mark.parametrize(
    "html",
    [
        "<div id=disqus_thread><p>Nice</p></div>",
        "<ol class=commentlist><li><p>Nice</p></ol>",
        "<ins class=adsbygoogle>Buy</ins>",
        "<ins class=adsbygoogle><div><p>Buy</p></div></ins>",
        "<div id=div-gpt-ad-1234>Buy</div>",
        "<div class=cookie-law-info><p>We use cookies</p></div>",
    ],
)
def test_removes_ads_and_comments_from_article(html):
    assert (
        main_text(f"<article><p>{ARTICLE_TEXT}</p>{html}<p>End</article>").text
        == f"{ARTICLE_TEXT}\nEnd"
    )
    assert main_text(f"<article></article>{html}").text == ""


def test_preserves_body_split_across_unnamed_siblings():
    assert (
        main_text(f"<div><p>{ARTICLE_TEXT}</div><div><p>End</div>").text
        == f"{ARTICLE_TEXT}\nEnd"
    )
    assert (
        main_text(f"<div id=a><div><p>Start</div><div>{ARTICLE_TEXT}</div>").text
        == f"Start\n{ARTICLE_TEXT}"
    )


@pytest.mark.parametrize(
    "frame",
    [
        "<main><h2>Start</h2><div><p>{}</div><ul><li>End</ul></main>",
        "<div class=text><p>Start</p><section><p>{}</section><section id=related-work><p>End",
        "<div class=post><p>Start</p><table><tr><td>{}<td>End</table></div>",
        "<div class=entry><div class=a>Start</div><div class=b><p>{}</div><div class=c><p>End",
    ],
    ids=count(),
)
def test_expands_dominant_block_to_enclosing_article(frame):
    assert (
        main_text("<div>Top</div>" + frame.format(ARTICLE_TEXT)).text
        == f"Start\n{ARTICLE_TEXT}\nEnd"
    )


HTML_FRAGMENTS = """<div> </div> <article> </article> <main> <h1> </h1> <p> </p> <a> </a> <li> <td> <form>
    <header> <nav> </nav> <svg> <pre> <br> <!-- --> <script> <div <span class=ad id=comments hidden
    < > = " & &# &#x ; 0 55296 99999999999 word \0 \ud800""".split()


@given(st.lists(st.sampled_from([*HTML_FRAGMENTS, " "]), max_size=40).map("".join))
def test_arbitrary_markup_does_not_raise(html):
    text = main_text(html).text
    ballot = ballot_of(html)
    assert text == text.strip() and "\n\n" not in text
    assert ballot or not text


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert main_text("<div><b>" * 30_000 + "deep")[0] == "deep"
    assert main_text("<article>" + "<p><b>word<br>" * 100_000)[0] == "\n".join(
        ["word"] * 100_000
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_host_consensus_overrides_per_page_selection(
    spark, configure, tmp_path, broadcast_bytes
):
    configure(BROADCAST_BYTES_SETTING, broadcast_bytes)
    expected = [
        (make_page(page_id, ARTICLE_TEXT, "Teaser"), ARTICLE_TEXT, True)
        for page_id in range(6)
    ]
    expected += [
        (make_page(page_id, ARTICLE_TEXT, frame="gallery"), ARTICLE_TEXT, True)
        for page_id in (6, 6)
    ]
    expected += [
        (
            make_page(7, "Hi \U0001f600", ARTICLE_TEXT, "user@NEWS.example.org:8080"),
            "Hi \U0001f600",
            True,
        ),
        (make_page(8, "Short", ARTICLE_TEXT, "lone.example.org"), ARTICLE_TEXT, False),
        (make_page(9, ARTICLE_TEXT, frame="special"), ARTICLE_TEXT, False),
        (
            make_page(10, ARTICLE_TEXT) | {"url": None, "page_id": None},
            ARTICLE_TEXT,
            False,
        ),
        (make_page(11, ARTICLE_TEXT) | {"html": None}, "", False),
    ]
    actual_df = jobs.page_texts(
        spark, write_tables(tmp_path, pages=[row for row, *_ in expected])
    )
    assert_same_rows(
        actual_df.drop("path"),
        [
            dict(page_id=row["page_id"], url=row["url"], text=text, n_chars=len(text))
            | {"by_consensus": by_consensus}
            for row, text, by_consensus in expected
        ],
    )
    assert (
        actual_df.filter("page_id = 7").first().path == "body div.wrap div.entry.post-*"
    )


def test_extracts_articles_from_hosts_with_multiple_templates(spark, tmp_path):
    pages = []
    templates = ["entry", "recipe", "review", "gallery", "essay", "letter"]
    for i, frame in enumerate(templates):
        hosts = [("uneven", templates[:i])] * (300, 10, 10, 9, 3, 2)[i]
        for host, teaser_classes in hosts + [("crowded", templates)] * (10 - i):
            text_by_class = dict.fromkeys(teaser_classes, "A teaser") | {
                frame: f"{len(pages)} {ARTICLE_TEXT}"
            }
            pages.append(make_page_with_blocks(len(pages), host, **text_by_class))
    assert run_extraction(spark, tmp_path, pages) == {
        i: f"{i} {ARTICLE_TEXT}" for i in range(len(pages))
    }


def test_consensus_vote_matches_reference(spark, tmp_path):
    rng, lengths_by_page = random.Random(0), {}
    for page_id in range(600):
        names = rng.sample("abcd", rng.randint(1, 3))
        lengths_by_page[page_id, f"h{page_id % 40}"] = dict(zip(names, [300, 90, 10]))

    def get_rankings(host):
        return [
            list(lengths)
            for (_, page_host), lengths in lengths_by_page.items()
            if page_host == host
        ]

    def count_votes(host, candidate, other):
        return sum(
            ranking[0] == candidate and other in ranking
            for ranking in get_rankings(host)
        )

    pages, expected, case_counts = [], {}, Counter()
    for (page_id, host), lengths in lengths_by_page.items():
        candidates = [name for name in lengths if count_votes(host, name, name) >= 2]
        losses = Counter()
        for left, right in permutations(candidates, 2):
            left_votes = count_votes(host, left, right)
            right_votes = count_votes(host, right, left)
            losses[left] += (
                lengths[left] * left_votes**2 < lengths[right] * right_votes**2
            )
            case_counts["tied"] += left_votes == right_votes > 0
        selected = min(candidates, key=losses.__getitem__, default=next(iter(lengths)))
        pages.append(
            make_page_with_blocks(
                page_id, host, **{name: name * size for name, size in lengths.items()}
            )
        )
        expected[page_id] = selected * lengths[selected]
        case_counts["outvoted"] += lengths[selected] < 300
    assert run_extraction(spark, tmp_path, pages) == expected
    assert min(case_counts.values()) > 20


def test_removes_blocks_repeated_across_distinct_articles(spark, tmp_path):
    def make_article_page(page_id, host, article_text):
        html = f"""<article><ul><li><a href=/>Home</a></ul><h1>No. {page_id}</h1>
            <div class=body><p>{article_text}</div><div class=k7><p>Join our club</div>
            <div class=note><p>Note {page_id}</div><p>The end</article>"""
        return {"page_id": page_id, "url": f"https://{host}.example.org/", "html": html}

    pages = [make_article_page(i, "varied", f"{i} {ARTICLE_TEXT}") for i in range(6)]
    pages += [make_article_page(i, "mirror", ARTICLE_TEXT) for i in range(6, 12)]
    expected = {i: f"No. {i}\n{i} {ARTICLE_TEXT}\nNote {i}\nThe end" for i in range(6)}
    for i in range(6, 12):
        expected[i] = f"Home\nNo. {i}\n{ARTICLE_TEXT}\nJoin our club\nNote {i}\nThe end"
    assert run_extraction(spark, tmp_path, pages) == expected


def test_prefers_article_with_headline_over_consensus_block_without_one():
    consensus_block = {
        "key": ballot_of("<div class=entry>Text").key,
        "against": None,
        "boilerplate": None,
    }
    html = f"<div class=entry>Teaser</div><article><h1>Head</h1><p>{ARTICLE_TEXT}</article>"
    assert main_text(html, [consensus_block]) == (
        f"Head\n{ARTICLE_TEXT}",
        "body article",
        False,
    )


def test_extracts_articles_from_supplied_corpus(spark, supplied):
    def extract_article_text(html):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in read_table_rows(supplied, "pages")
    }
    actual = to_records(jobs.page_texts(spark, supplied))
    assert {row["page_id"]: row["text"] for row in actual} == expected
