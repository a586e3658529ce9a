"""Tests for main-text extraction, using synthetic pages with hand-written expected results."""

import time
from collections import Counter
from operator import eq
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwright.llm.html_content import Page
from shelfwright.llm.html_extraction import extract_main_text, host, learn_templates
from tests.comparison import rows
from tests.llm.corpus import (
    assert_clashing_columns_kept,
    generate_text,
    with_clashing_columns,
)

TAG_SOUP = """<p> </p> <li> <a> </a> <nav> <main> <article> </article> <header> <h1> </h2> <svg> </svg>
    <q/role=main> <q/role=article> <!-- < > x &""".split()


def make_pages_df(spark, pages):
    return spark.createDataFrame(
        [(i, *page) for i, page in enumerate(pages)],
        "page_id bigint, url string, html string",
    )


def collect_texts(extracted_df) -> list[str]:
    return [text for _, text in rows(extracted_df, "page_id", "text")]


def make_non_semantic_page(page_id: int, story: str) -> str:
    """Build a page with no semantic markup, so its boilerplate can only be detected by repetition."""
    header = f'<div class="x{page_id}"><div>Welcome <span>home</span></div></div>'
    return f"{header}<div><p>{story}</div><div>Imprint</div>"


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<title>T</title><script>a='</p><p>x'</script><style>p{}</style><!-- <p>c -->text",
            ["text"],
        ),
        (
            "<p>a<b>b</b> \n c<br>d<p>&lt;p&gt; &amp;amp; &#233;&nbsp;1 < 2",
            ["ab c", "d", "<p> &amp; é 1 < 2"],
        ),
        (
            '<P TITLE="a>b">one</P><ul><li>two<li>three</ul><table><td>4<td>5',
            ["one", "two", "three", "4", "5"],
        ),
        (
            "<nav>menu</nav><div>loose</div><article><h1>T</h1><p><b>x<p>y</article><footer>f",
            ["T", "x", "y"],
        ),
        (
            "<article><header><h1>T</h1>by me</header>x<aside>a</aside><form>f</form></article>",
            ["T", "x"],
        ),
        (
            '<article>x</article><div id="userComments"><article>a long, long comment</article></div>',
            ["x"],
        ),
        (
            '<p>x<div class="top ad-slot">buy</div><p hidden>h<p style="display: none">h<p class=road>y',
            ["x", "y"],
        ),
        (
            '<body class="sidebar"><form><h1>T</h1><p>the whole page</p></form><form>search</form>',
            ["T", "the whole page"],
        ),
        (
            '<div class="has-sidebar">x</div><div><a href=/>Home</a> | <a href=/b>About</a></div>',
            ["x"],
        ),
        (
            "<main><h1>T</h1><p>a story of some length</p></main><article>teaser</article>",
            ["T", "a story of some length"],
        ),
        (
            "<span><article>a</span>b<svg><text>s</text></svg><svg/>c</article>loose",
            ["abc"],
        ),
        ("<header><h1>Site</h1></header><article></article>loose", []),
        ('<p>cut <a href="/of', ["cut"]),
        (
            "<main><p>story</p><div><a href=/>Back</a></div></main><article>a long teaser</article>",
            ["story"],
        ),
        (
            "<article><h1>T</h1>story</article><article><h2>Next</h2>a long teaser</article>",
            ["T", "story"],
        ),
        ('<p class="ad">buy<br>now</p><p>x', ["x"]),
        (
            "<div>an offer</div><div><div><h1>T</h1></div><p>the whole long story</div><p>Nice!",
            ["T", "the whole long story"],
        ),
        (
            "<div><h1>A long, long title</h1>by me</div><div>the story</div>",
            ["A long, long title", "by me", "the story"],
        ),
        ("<p>&#0000000000065;&#" + "9" * 5000 + ";", ["A�"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_main_blocks(html, blocks):
    assert Page(html).main_blocks() == blocks


@pytest.mark.parametrize("region", ["article", "main", "div"])
@pytest.mark.parametrize(
    "part",
    [
        '<section id="related-work"><p>kept</section>',
        '<table class="market-share"><td>kept</table>',
        '<div class="social-science">kept</div>',
        '<pre><span class="hljs-comment">kept</span></pre>',
        '<pre><span class="token comment">kept</span></pre>',
    ],
)
def test_partial_class_or_id_match_does_not_remove_article_content(region, part):
    story = f'<{region}><h1>T</h1><p>a story of some length</p>{part}<p class="share-bar">s</{region}>'
    page = Page(f'{story}<div id="acme-comments"><article>Nice!</article></div>')
    assert page.main_blocks() == ["T", "a story of some length", "kept"]


def test_article_and_lead_paragraph_are_not_classified_as_boilerplate():
    menu = "<nav>a menu that is far longer than the story</nav>"
    assert Page(
        f'{menu}<article class="post comments-open">x</article>'
    ).main_blocks() == ["x"]
    assert Page(
        "<article><header><h1>T</h1><p>lead</header>x</article>"
    ).main_blocks() == ["T", "lead", "x"]
    assert Page(
        '<div class="social-science">story</div><div id="acme-ads">buy'
    ).main_blocks() == ["story"]


@given(st.lists(st.sampled_from(TAG_SOUP)))
def test_parses_arbitrary_malformed_html(fragments):
    page = Page("".join(fragments))
    assert all(page.main_blocks(page.subtrees()))


@pytest.mark.parametrize(
    "unit",
    ["<div>x", "<span>", "</i></div>", "<a b='", "<!--", "<", "<nav><h1>", "<li><ul>"],
)
def test_parses_pathological_markup_in_linear_time(unit):
    start_time = time.process_time()
    Page(unit * 40_000).main_blocks()
    assert time.process_time() - start_time < 5


def test_templates_are_learned_per_host(spark, as_if_large):
    urls = ["https://www.big.example/", "http://BIG.example:80/"] * 5 + [
        "http://small.example/",
        None,
    ]
    extracted_df = extract_main_text(
        make_pages_df(
            spark,
            [
                (url, make_non_semantic_page(i, f"story {i}"))
                for i, url in enumerate(urls)
            ],
        )
    )
    assert collect_texts(extracted_df) == [f"story {i}" for i in range(10)] + [
        f"Welcome home story {i} Imprint" for i in (10, 11)
    ]
    assert rows(extracted_df.groupBy("template_subtrees").count()) == [(0, 2), (3, 10)]


def test_removes_article_boilerplate_but_preserves_quotes_and_duplicate_pages(spark):
    stories = [
        f"story {i}" + ("<p>a popular quote" if i < 5 else "") for i in range(10)
    ] + ["story 9"] * 90
    pages = [
        ("//a.example", f"<article><p>{story}<p>Follow us!</article>")
        for story in stories
    ]
    assert collect_texts(extract_main_text(make_pages_df(spark, pages))) == [
        story.replace("<p>", " ") for story in stories
    ]


def test_preserves_story_on_a_third_of_pages_but_removes_banner_on_half(spark):
    stories = [
        (
            "the story that was copied again and again"
            if i % 3 == 0
            else generate_text(i, 12)
        )
        for i in range(18)
    ]
    pages = [
        (
            "//a.example",
            f"<div><p>{story}</div><div>day {i}</div>" + "<div>Join us</div>" * (i % 2),
        )
        for i, story in enumerate(stories)
    ]
    expected = [f"{story} day {i}" for i, story in enumerate(stories)]
    assert collect_texts(extract_main_text(make_pages_df(spark, pages))) == expected


def test_removes_unlabeled_rotating_ads(spark, as_if_large):
    stories = [generate_text(i, 30) for i in range(100)]
    layout = "<div>offer {}</div><div><p>{}</div>"
    pages = [
        ("//a.example", layout.format(i % 20, story)) for i, story in enumerate(stories)
    ]
    extracted_df = extract_main_text(make_pages_df(spark, pages))
    assert collect_texts(extracted_df) == stories
    assert rows(extracted_df.groupBy("template_subtrees").count()) == [(1, 100)]


def test_repeated_quotes_and_titles_are_not_template_variants(spark):
    quotes = [
        "a popular quote" if i < 10 else generate_text(1000 + i, 3) for i in range(100)
    ]
    stories = [
        (f"part {i % 20}", generate_text(i, 9), quotes[i], generate_text(500 + i, 9))
        for i in range(100)
    ]
    layout = "<section><h1>{}</h1></section><div>{}</div><div>{}</div><div>{}</div>"
    pages = [("//a.example", layout.format(*story)) for story in stories]
    assert collect_texts(extract_main_text(make_pages_df(spark, pages))) == [
        " ".join(story) for story in stories
    ]


def test_templates_match_reference_subtree_counts_per_host(spark):
    rng = Random(3)
    fragments = [f"<div>box {i}<p>line {i % 3}</div>" for i in range(12)]
    pages = [
        (
            rng.choice("aaabc"),
            f"<h1>{i}</h1>" + "".join(rng.choices(fragments, range(1, 13), k=5)),
        )
        for i in range(100)
    ]
    page_counts = Counter(host for host, _ in pages)
    subtree_counts = Counter(
        (host, digest) for host, html in pages for digest in Page(html).subtrees()
    )
    expected = [
        key
        for key, count in subtree_counts.items()
        if count >= 4 and count / page_counts[key[0]] >= 0.4
    ]
    pages_df = make_pages_df(spark, [(f"//{host}", html) for host, html in pages])
    templates_df = learn_templates(
        pages_df, layout_share=0.4, prose_share=0.4, variant_share=0.4
    )
    assert (
        rows(templates_df.selectExpr("host", "explode(template)"))
        == sorted(expected)
        != []
    )


def test_removes_template_from_sample_pages_without_semantic_tags(spark, data_root):
    pages_df = spark.read.parquet(str(data_root / "sf0.1" / "pages.parquet"))
    top_host = (
        pages_df.groupBy(host(F.col("url")).alias("host"))
        .count()
        .orderBy(F.desc("count"))
        .first()
        .host
    )
    pages_df = pages_df.where(host(F.col("url")) == top_host)
    tag_pattern = "<(/?)(nav|article|footer|div|h1|a)( [^>]*)?>"
    non_semantic_df = pages_df.withColumn(
        "html", F.regexp_replace("html", tag_pattern, "<$1div>")
    )
    expected = collect_texts(extract_main_text(pages_df))
    actual = collect_texts(extract_main_text(non_semantic_df))
    baseline = [
        " ".join(Page(html).main_blocks())
        for _, html in rows(non_semantic_df, "page_id", "html")
    ]
    assert not any(map(eq, baseline, expected))
    assert sum(map(eq, actual, expected)) > 0.8 * len(expected)


def test_saved_templates_apply_to_a_later_crawl(spark):
    templates_df = learn_templates(
        make_pages_df(
            spark,
            [("//a.example", make_non_semantic_page(i, str(i))) for i in range(4)],
        )
    )
    assert collect_texts(
        extract_main_text(
            make_pages_df(spark, [("//a.example", make_non_semantic_page(9, "new"))]),
            templates_df,
        )
    ) == ["new"]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    pages_df = make_pages_df(
        spark,
        [("//a.example", None), ("not a URL", ""), (None, f"<article>{long_text}")],
    )
    extracted_df = extract_main_text(
        with_clashing_columns(pages_df.union(pages_df)).withColumn(
            "text", pages_df.page_id
        )
    )
    assert collect_texts(extracted_df) == ["", "", "", "", long_text, long_text]
    assert_clashing_columns_kept(extracted_df.collect())
