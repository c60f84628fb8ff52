"""Test that URL verdicts match a recursive reference implementation and generalize to unseen URLs.

All hosts and paths are synthetic.
"""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from marketlake.errors import ConfigurationError
from marketlake.llm import queries
from marketlake.llm.url_filter import UrlRule, cross_validate, filter_urls
from marketlake.llm.url_templates import TreeParams, TemplateTree, learn_templates
from marketlake.session import scratch_scope
from tests.llm.texts import ASCII_LOWER, collect_multiset, generate_unique_words

LABELLED_SCHEMA = "url STRING, unwanted BOOLEAN"

# Fraction of unwanted pages for each URL template.
UNWANTED_RATE_BY_TEMPLATE = {
    "shop.test/item/{slug}": 0.05,
    "shop.test/tag/{slug}/page/{number}": 0.95,
    "shop.test/search/{slug}/page/{number}": 0.97,
    "shop.test/help/{number}.html": 0.0,
    "news.test/tag/{slug}": 0.05,
    "news.test/{number}/{slug}": 0.02,
    "forum.test/{slug}/posts": 0.1,
    "forum.test/{slug}/login": 0.98,
}


def generate_crawl(seed: int, size: int) -> list[tuple[str, bool | None, float]]:
    rng, rows = random.Random(seed), []
    for template, unwanted_rate in rng.choices(
        list(UNWANTED_RATE_BY_TEMPLATE.items()), k=size
    ):
        url = "https://" + template.format(
            slug=generate_unique_words(rng, 1)[0], number=rng.randrange(10**6)
        )
        rows.append(
            (
                url,
                rng.random() < unwanted_rate if rng.random() < 0.4 else None,
                unwanted_rate,
            )
        )
    return rows


def reference_url_parts(url: str | None) -> tuple[str, str]:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    return host.translate(ASCII_LOWER), slash + path


def reference_templates(
    pages: list[tuple], params: TreeParams
) -> dict[str, tuple[str, str]]:
    """Return the template and verdict for each URL. The input URLs must be distinct."""
    all_labels = [label for _, label in pages if label is not None]
    prior = sum(all_labels) / len(all_labels)
    result = {}

    def get_labels(members) -> list[bool]:
        return [label for *_, label in members if label is not None]

    def has_similar_rate(left: list[bool], right: list[bool]) -> bool:
        pooled_rate = sum(left + right) / len(left + right)
        margin = math.sqrt(
            params.critical_value
            * pooled_rate
            * (1 - pooled_rate)
            * (1 / len(left) + 1 / len(right))
        )
        return abs(sum(left) / len(left) - sum(right) / len(right)) <= max(
            params.tolerance, margin
        )

    def build_subtree(template: str, members: list[tuple]) -> None:
        terminal_members = [member for member in members if not member[1]]
        labels = get_labels(terminal_members)
        purity = (sum(labels) + params.prior_weight * prior) / (
            len(labels) + params.prior_weight
        )
        is_blocked = len(labels) >= params.min_labels and purity >= params.max_purity
        result.update(
            {
                url: (template, "block" if is_blocked else "allow")
                for url, *_ in terminal_members
            }
        )

        segment_counts = Counter(rest[0] for _, rest, _ in members if rest)
        children = defaultdict(list)
        for url, rest, label in members:
            if rest:
                children[
                    rest[0] if segment_counts[rest[0]] >= params.min_urls else "*"
                ].append((url, rest[1:], label))
        labelled = {
            name: get_labels(rows)
            for name, rows in children.items()
            if len(get_labels(rows)) >= params.min_labels
        }
        bin_leaders = {}
        for name in sorted(labelled, key=lambda name: (-len(labelled[name]), name)):
            bin_leaders.setdefault(
                math.floor(
                    sum(labelled[name]) / len(labelled[name]) / params.tolerance
                ),
                name,
            )
        leaders = {
            name: next(
                x
                for x in bin_leaders.values()
                if has_similar_rate(labelled[name], labelled[x])
            )
            for name in labelled
        }
        merge_targets = {leader for name, leader in leaders.items() if leader != name}
        branches = defaultdict(list)
        for name, rows in children.items():
            branches[
                f"~{leaders[name]}" if leaders.get(name) in merge_targets else name
            ] += rows
        for name, rows in branches.items():
            build_subtree(f"{template}/{name}", rows)

    members_by_host = defaultdict(list)
    for url, label in pages:
        host, path = reference_url_parts(url)
        segments = [
            segment for segment in re.sub("[0-9]+", "{n}", path).split("/") if segment
        ]
        members_by_host[host].append(
            (
                url,
                segments[: params.max_depth]
                + ["**"] * (len(segments) > params.max_depth),
                label,
            )
        )
    for members in members_by_host.values():
        build_subtree("", members)
    return result


@pytest.fixture(scope="module")
def tree(frame):
    return learn_templates(
        frame([row[:2] for row in generate_crawl(1, 3_000)], LABELLED_SCHEMA)
    )


def test_tree_matches_recursive_reference(frame):
    rng, pages = random.Random(2), []
    unwanted_rates = defaultdict(lambda: rng.choice([0.0, 0.1, 0.5, 0.9, 1.0]))
    for i in range(4_000):
        segments = rng.choices(
            ["a", "b", "c", "d", "p7", "p12", "", *generate_unique_words(rng, 2)],
            k=rng.randint(0, 5),
        )
        host = rng.choice(["hot.test", "hot.test", "warm.test", f"h{i % 90}.test"])
        label = (
            rng.random() < unwanted_rates[host, *segments[:2]]
            if rng.random() < 0.6
            else None
        )
        pages.append((f"http://{host}/{'/'.join(segments)}?n={i}", label))
    params = TreeParams(max_depth=3)
    pages_df = frame(pages, LABELLED_SCHEMA)

    expected = reference_templates(pages, params)
    result_df = filter_urls(pages_df, learn_templates(pages_df, params))
    assert {
        row.url: (row.template, row.verdict) for row in result_df.collect()
    } == expected
    assert {verdict for _, verdict in expected.values()} == {"allow", "block"}


def test_classifies_unseen_urls_by_template(frame, tree):
    unseen_df = frame(
        [(url, rate > 0.5) for url, _, rate in generate_crawl(9, 1_000)],
        LABELLED_SCHEMA,
    )
    assert set(
        collect_multiset(filter_urls(unseen_df, tree), "unwanted", "verdict")
    ) == {(True, "block"), (False, "allow")}


def test_saved_tree_survives_scratch_cleanup_and_overwrites_previous_tree(
    spark, frame, tmp_path
):
    params = TreeParams(max_depth=2, max_purity=0.6)
    columns = ("url", "template", "purity", "verdict")
    unseen_df = frame([row[:2] for row in generate_crawl(9, 300)], LABELLED_SCHEMA)
    learn_templates(frame([], LABELLED_SCHEMA)).save(tmp_path)
    assert collect_multiset(
        filter_urls(unseen_df, TemplateTree.load(spark, tmp_path)), "verdict"
    ) == {("allow",): 300}

    with scratch_scope(spark):
        trained_tree = learn_templates(
            frame([row[:2] for row in generate_crawl(1, 1_000)], LABELLED_SCHEMA),
            params,
        )
        expected = collect_multiset(filter_urls(unseen_df, trained_tree), *columns)
        trained_tree.save(tmp_path)
    assert (
        collect_multiset(
            filter_urls(unseen_df, TemplateTree.load(spark, tmp_path)), *columns
        )
        == expected
    )


def test_cross_validation_does_not_leak_labels_across_folds(frame):
    # The folds have opposite labels for "split", so its URLs can only be classified correctly through label leakage.
    fold_labels = {
        "junk": (True, True),
        "fine": (False, False),
        "split": (True, False),
        "unlabelled": (None, None),
    }
    labels_by_url = {
        f"http://{name}.test/{i}": labels
        for name, labels in fold_labels.items()
        for i in range(200)
    }
    pages = [
        (url, labels[zlib.crc32(url.encode()) % 2])
        for url, labels in labels_by_url.items()
    ]
    false_negatives = sum(label for url, label in pages if "split" in url)

    curve = {
        row[0]: row[1:]
        for row in cross_validate(
            frame([*pages * 2, (None, True)], LABELLED_SCHEMA), folds=2
        ).collect()
    }
    assert len(curve) == 19
    assert curve[0.75] == (
        400 - false_negatives,
        200 / (400 - false_negatives),
        200 / (200 + false_negatives),
    )
    assert cross_validate(frame([], LABELLED_SCHEMA), folds=2).isEmpty()


def test_merges_similar_sections_into_one_template(frame, tree):
    urls = [
        (f"http://shop.test/{section}/new/page/3",) for section in ("tag", "search")
    ]
    (template,) = collect_multiset(
        filter_urls(frame(urls, "url STRING"), tree), "template"
    )
    assert re.fullmatch(r"/~(tag|search)/\*/page/\{n}", template[0])


def test_sparse_labels_and_duplicate_urls_do_not_trigger_blocking(frame):
    pages = [(f"http://a.test/few/{n}", True) for n in range(4)] + [
        ("http://b.test/copy", True)
    ] * 50
    pages += [
        (f"http://c.test/tied/{n}", label) for n in range(20) for label in (True, False)
    ]
    pages_df = frame(pages, LABELLED_SCHEMA)
    assert collect_multiset(
        filter_urls(pages_df, learn_templates(pages_df)), "verdict"
    ) == {("allow",): len(pages)}


def test_applies_longest_matching_rule_and_handles_edge_case_urls(frame, tree):
    rules = [
        *queries.URL_RULES,
        UrlRule("allow", "forum.test", "/staff/"),
        UrlRule("allow", "net", "/es/"),
    ]
    long_path = "/es" + "/x1" * 100_000
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.com?to=/en/": ("example.com", "", None, "allow"),
        "HTTP://A.Example.COM/en/X#b?c": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://Ä.net:80/es/\n": ("Ä.net:80", "/es/\n", None, "allow"),
        "x?y://net/fr/://z": ("net", "/fr/://z", "net/fr/", "block"),
        "http://a.net" + long_path: ("a.net", long_path, "net/es/", "block"),
        "http://forum.test/*/login": ("forum.test", "/*/login", None, "block"),
        "http://forum.test/staff/login": (
            "forum.test",
            "/staff/login",
            "forum.test/staff/",
            "allow",
        ),
        "http://forum.test/x/login/a/b/c": (
            "forum.test",
            "/x/login/a/b/c",
            None,
            "allow",
        ),
    }
    pages_df = frame(
        [(url, 1, 2, 3) for url in [*expected] * 2],
        "url STRING, verdict INT, host INT, segments INT",
    )
    actual = collect_multiset(
        filter_urls(pages_df, tree, rules),
        "url",
        "host",
        "path",
        "rule",
        "verdict",
        "segments",
    )
    assert actual == {(url, *result, 3): 2 for url, result in expected.items()}


def test_url_verdicts_blocks_empty_page_section_and_applies_rules(
    spark, frame, corpus, tmp_path
):
    pages = [(page["page_id"], page["url"], page["html"]) for page in corpus("pages")]
    empty_page_html = (
        "<script>var a = 1;</script><nav>Home</nav><p>Nothing was found.</p>"
    )
    pages += [
        (-n, f"https://thin.example.org/search/{n}", empty_page_html if n % 9 else None)
        for n in range(1, 40)
    ]
    frame(pages, "page_id BIGINT, url STRING, html STRING").write.parquet(
        str(tmp_path / "pages.parquet")
    )

    expected = Counter()
    for page_id, url, _ in pages:
        host, path = reference_url_parts(url)
        matching_rules = [
            x
            for x in queries.URL_RULES
            if f".{host}".endswith(f".{x.host}") and path.startswith(x.path)
        ]
        rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        verdict = rule.verdict if rule else "block" if page_id < 0 else "allow"
        expected[page_id, host, path, rule and rule.name, verdict] += 1
    assert (
        collect_multiset(
            queries.url_verdicts(spark, tmp_path),
            "page_id",
            "host",
            "path",
            "rule",
            "verdict",
        )
        == expected
    )


def test_handles_empty_input_and_rejects_invalid_rule_verdict(frame):
    empty_df = frame([], LABELLED_SCHEMA)
    assert filter_urls(empty_df, learn_templates(empty_df)).isEmpty()
    with pytest.raises(ConfigurationError):
        UrlRule("maybe", "com")
