import random
import re
from collections import Counter
from html import unescape
from os.path import commonprefix

import pytest

from marketlake.llm import queries
from marketlake.llm.html_lines import extract_page_lines
from marketlake.llm.page_diff import longest_common_subsequence, extract_main_text
from tests.llm.texts import collect_multiset

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def make_unmarked_page(section: str, story: str) -> str:
    """Build an HTML page with no semantic markup identifying the article."""
    return f"<div>Welcome to {section}</div><div>Home</div><div>{story}</div><div>More in {section}</div>"


def extract_article_text(html: str) -> str:
    blocks = re.split(
        r"</?(?:h1|p|br)>", re.search(r"(?s)<article>(.*)</article>", html)[1]
    )
    return "\n".join(
        filter(
            None,
            (" ".join(unescape(block.replace("<b>", "")).split()) for block in blocks),
        )
    )


def test_query_extracts_each_sample_article(spark, corpus_dir, corpus):
    texts = [
        (page["page_id"], page["url"], extract_article_text(page["html"]))
        for page in corpus("pages")
    ]
    expected = Counter((*row, len(row[-1])) for row in texts)
    assert (
        collect_multiset(
            queries.page_main_text(spark, corpus_dir),
            "page_id",
            "url",
            "text",
            "n_chars",
        )
        == expected
    )


def test_page_diff_extracts_sample_articles_without_semantic_markup(frame, corpus):
    def strip_semantic_markup(html: str) -> str:
        return re.sub(r"<(/?)(?:nav|article|footer|div|a)\b[^>]*>", r"<\1div>", html)

    host_counts = Counter(page["url"].split("/")[2] for page in corpus("pages"))
    pages = [
        page for page in corpus("pages") if host_counts[page["url"].split("/")[2]] > 1
    ]
    pages_df = frame(
        [
            (page["page_id"], page["url"], strip_semantic_markup(page["html"]))
            for page in pages
        ],
        PAGES_SCHEMA,
    )
    expected = Counter(
        (page["page_id"], extract_article_text(page["html"])) for page in pages
    )

    assert collect_multiset(extract_main_text(pages_df), "page_id", "text") == expected
    unpaired_df = pages_df.selectExpr("page_id", "string(NULL) AS url", "html")
    assert (
        not collect_multiset(extract_main_text(unpaired_df), "page_id", "text")
        & expected
    )


def test_pairing_and_template_removal_match_brute_force_per_host(frame):
    rng, pages_by_host = random.Random(2), {}
    for i in range(300):
        template = [f"line {n}" for n in range(8) if rng.random() < 0.6]
        path = "/" + "".join(rng.choices("abc", k=5))
        pages_by_host.setdefault(f"h{i % 5}.example", {})[path] = [
            *template[:3],
            f"own story {i}",
            *template[3:],
        ]

    rows, expected = [], Counter()
    for host, pages in pages_by_host.items():
        for path, lines in pages.items():
            neighbours = max((x for x in pages if x < path), default=""), min(
                (x for x in pages if x > path), default=""
            )
            # On a tie in common prefix length, max picks the preceding path.
            nearest = pages[
                max(neighbours, key=lambda other: len(commonprefix([path, other])))
            ]
            rows.append(
                (
                    0,
                    f"http://{host}{path}",
                    "".join(f"<div>{line}</div>" for line in lines),
                )
            )
            expected[
                rows[-1][1], "\n".join(line for line in lines if line not in nearest)
            ] += 1
    assert (
        collect_multiset(extract_main_text(frame(rows, PAGES_SCHEMA)), "url", "text")
        == expected
    )


def test_preserves_article_text_despite_misleading_attributes_teasers_and_revisions(
    frame,
):
    paragraphs = [f"Paragraph {i} of the story." for i in range(6)]
    paper = '<article><h1>{}</h1><section id="related-work"><p>Earlier</section><h2 id="social-impact">Impact</h2>'
    teasers = '<div class="related-stories"><p>{}</div></article>'
    cases = [
        (
            "papers",
            paper.format("Alpha") + teasers.format("See Beta"),
            "Alpha\nEarlier\nImpact",
        ),
        (
            "papers",
            paper.format("Beta") + teasers.format("See Alpha"),
            "Beta\nEarlier\nImpact",
        ),
        (
            "framed",
            '<nav>Home</nav><div class="page sidebar-left"><p>The story<div class="ad">Buy</div>',
            "The story",
        ),
        (
            "teased",
            "<div><p>The whole story</div><article><p>Teaser</p></article>",
            "The whole story\nTeaser",
        ),
        *(
            ("news", "<div>Our site</div><p>" + "<p>".join(x), "\n".join(x))
            for x in (paragraphs[:5], paragraphs[1:])
        ),
    ]
    pages = frame(
        [
            (n, f"http://{host}.example/{n}", html)
            for n, (host, html, _) in enumerate(cases)
        ],
        PAGES_SCHEMA,
    )
    assert [
        row.text for row in extract_main_text(pages).orderBy("page_id").collect()
    ] == [x for *_, x in cases]


def test_removes_nearest_path_template_across_range_partition_boundaries(
    frame, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (
            page_id,
            f"https://site.example/{page_id // 2:03}/{page_id}",
            make_unmarked_page(f"s{page_id // 2}", f"Story {page_id}"),
        )
        for page_id in range(62)
    ]
    expected = Counter((page_id, f"Story {page_id}", 3) for page_id in range(62))
    assert (
        collect_multiset(
            extract_main_text(frame(rows, PAGES_SCHEMA)),
            "page_id",
            "text",
            "n_shared_lines",
        )
        == expected
    )


def test_handles_duplicates_other_hosts_shared_article_text_and_edge_cases(frame):
    story = make_unmarked_page("news", "The story")
    other_story = make_unmarked_page("news", "Another story")
    full_text = "Welcome to news\nHome\nThe story\nMore in news"
    make_article = "<article><h1>{}</h1><p>Said in both.</p><div>Print this page</div></article>".format
    cases = [
        (1, "http://a.example/news/1", story, "The story"),
        (1, "http://a.example/news/1", story, "The story"),
        (2, "HTTPS://user@A.example:443/news/2#top", other_story, "Another story"),
        (3, "http://alone.example/news/1", story, full_text),
        (4, "http://copies.example/x", story, full_text),
        (5, "http://copies.example/x?ref=feed", story, full_text),
        (
            6,
            "http://marked.example/1",
            make_article("First title"),
            "First title\nSaid in both.",
        ),
        (
            7,
            "http://marked.example/2",
            make_article("Second title"),
            "Second title\nSaid in both.",
        ),
        (8, None, story, full_text),
        (9, "http://a.example/news/15", None, ""),
        (None, "", "", ""),
        (
            10,
            "http://long.example/",
            "<p>word</p>" * 20_000,
            "\n".join(["word"] * 20_000),
        ),
    ]
    pages = frame(
        [(*case[:3], "x", 1) for case in cases],
        f"{PAGES_SCHEMA}, text STRING, shared INT",
    )
    assert collect_multiset(extract_main_text(pages), "page_id", "text") == Counter(
        (case[0], case[3]) for case in cases
    )


def test_removes_template_from_all_consecutive_duplicates(frame, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    story = make_unmarked_page("news", "The story")
    rows = [
        (page_id, f"http://a.example/news/x?ref={page_id:02}", story)
        for page_id in range(30)
    ]
    rows += [(30, "http://a.example/news/x?ref=15b", f"<div>!</div>{story}")]
    rows += [(31, "http://a.example/about", make_unmarked_page("us", "Who we are"))]
    rows += [
        (32, "http://a.example/news/y", make_unmarked_page("news", "Another story"))
    ]
    expected = Counter(
        [*((page_id, "The story", 3) for page_id in range(30)), (30, "!\nThe story", 3)]
    )
    result = extract_main_text(frame(rows, PAGES_SCHEMA)).filter("page_id <= 30")
    assert collect_multiset(result, "page_id", "text", "n_shared_lines") == expected


def test_pairing_skips_any_number_of_superset_pages(frame):
    story = make_unmarked_page("news", "The story")
    htmls = [
        story,
        *(f"{story}<div>A longer addition, number {n}</div>" for n in range(8)),
        make_unmarked_page("news", "B"),
    ]
    rows = [
        (page_id, f"http://a.example/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    assert (
        extract_main_text(frame(rows, PAGES_SCHEMA)).filter("page_id = 0").first().text
        == "The story"
    )


def test_empty_input_returns_no_rows(frame):
    assert extract_main_text(frame([], PAGES_SCHEMA)).collect() == []


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a &amp;lt; b&nbsp;\n c &#x1F600; 1 < 2</p>", ["a &lt; b c 😀 1 < 2"]),
        ("<P>un<B>bro</B>ken<BR>next<p title='a>b'>last", ["unbroken", "next", "last"]),
        (
            '<title>t</title><script>"</p><p>x"</script><!-- <p>y --><style>p{}</style>z',
            ["z"],
        ),
        (
            "<header>Site</header><article><header><h1>Title</h1></header><p>Body</article>Tail",
            ["Title", "Body"],
        ),
        (
            "<main><p>Body</p><section id=comments><article><p>Me too</p></article></section></main>",
            ["Body"],
        ),
        (
            '<div class="has-sidebar"><p>Body<div class="left-sidebar">Side</div><p hidden>No</div>',
            ["Body"],
        ),
        (
            '<p class="ad">Buy<p>Body <button>Like</button> goes <a href=x>on</a>',
            ["Body goes on"],
        ),
        (
            "<ul><li><a href=/>Home</a><li>Point</ul><form><p>Sign up</form></b></div>",
            ["Point"],
        ),
        (
            "<main><article><h1>Own</h1></article><article><h2>Teaser</h2></article><p>More</main>",
            ["Own"],
        ),
        (
            "<main><p>Body</p><article class=comment><p>Me too</article></main>",
            ["Body"],
        ),
        (
            "<div id=sidebar-wrap><article><h1>Own</h1><aside>Side</aside><p>Body</article>Rest</div>",
            ["Own", "Body"],
        ),
        ("<form><main><p>Body</main></form>", ["Body"]),
        ("<div>" * 50_000 + "deep<a " + "<" * 50_000, ["deep"]),
        ("&#" + "9" * 5_000 + ";", ["�"]),
        ("&#" + "0" * 5_000 + "65;&#0066", ["AB"]),
    ],
    ids=range(15),
)
def test_extracts_rendered_text_and_excludes_boilerplate(html, expected):
    assert [
        line.text for line in extract_page_lines(html) if not line.is_furniture
    ] == expected


def test_longest_common_subsequence_matches_dynamic_programming():
    rng = random.Random(1)
    for _ in range(200):
        left, right = (rng.choices(range(6), k=rng.randrange(25)) for _ in range(2))
        lengths = [0] * (len(right) + 1)
        for value in left:
            prev_lengths = list(lengths)
            for i, other in enumerate(right):
                lengths[i + 1] = max(
                    prev_lengths[i] + (value == other), prev_lengths[i + 1], lengths[i]
                )
        indices, right_iter = longest_common_subsequence(left, right), iter(right)
        assert len(indices) == lengths[-1] and indices == sorted(set(indices))
        assert all(left[i] in right_iter for i in indices)
