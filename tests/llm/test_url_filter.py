"""Tests for the URL template tree, using synthetic sites."""

import random
import uuid

import pytest
from pyspark.sql import functions as F

from journeylens.llm.url_filter import (
    Branch,
    TemplateTree,
    UrlRule,
    looks_like_spam,
    merge_similar_branches,
)
from journeylens.sources.frames import create_small_df


def get_verdicts_by_page(spark, rows, rules=(), tree=TemplateTree()) -> dict:
    pages = create_small_df(
        spark,
        [(url, url, is_bad, "x") for url, is_bad in rows],
        "page_id string, url string, bad boolean, host string",
    )
    verdicts = tree.judge(pages, rules, F.col("bad")).collect()
    assert len(verdicts) == len(rows)
    return {row.page_id: row for row in verdicts}


@pytest.fixture(
    params=[TemplateTree(), TemplateTree(max_task_shapes=1)],
    ids=["one task", "many tasks"],
)
def tree(request) -> TemplateTree:
    return request.param


def test_merges_only_branches_with_similar_label_distributions():
    label_counts = {"a/": (50, 1), "b/": (50, 3), "c/": (50, 45), "d/": (0, 0)}
    branches = [Branch((name,), 100, *counts) for name, counts in label_counts.items()]
    assert [branch.name for branch in merge_similar_branches(branches, 6.63)] == [
        "{a,b}/",
        "c/",
        "d/",
    ]


def test_classifies_unfetched_urls_with_per_host_templates(spark):
    names = [first + second for first in "ghijk" for second in "mnopq"]
    rows = [
        *[
            (f"http://a.test/{section}/{number}.html", False)
            for section in ("news", "blog")
            for number in range(30)
        ],
        *[(f"http://a.test/user/{name}/ads", True) for name in names],
        *[(f"http://a.test/user/{name}/posts/", False) for name in names],
        *[
            (f"http://a.test/go/{uuid.UUID(int=number * 0xABCDEF12345)}", True)
            for number in range(20)
        ],
        *[(f"http://b.test/user/{name}/ads", False) for name in names],
    ]
    expected = {
        "http://a.test/blog/777.html?x=1": ("/{blog,news}/{n}.html", "allow"),
        "http://a.test/user/newcomer/ads": ("/user/*/ads", "block"),
        "http://a.test/user/newcomer/posts": ("/user/*/posts", "allow"),
        f"http://a.test/go/{uuid.UUID(int=2**127 - 1)}": ("/go/{id}", "block"),
        "http://b.test/user/newcomer/ads": ("/user/*/ads", "allow"),
        "http://new.test/a/b/c/d/e/f": ("/*/*/*/*/*/*", "allow"),
    }
    verdicts = get_verdicts_by_page(spark, rows + [(url, None) for url in expected])
    assert {
        url: (verdicts[url].template, verdicts[url].verdict) for url in expected
    } == expected


@pytest.mark.parametrize("clean_pages", [100, 100_000])
def test_spam_section_stays_blocked_regardless_of_clean_page_count(
    spark, tree, clean_pages
):
    clean_df = spark.range(clean_pages).select(
        F.format_string("http://a.test/news/%d", "id"), F.lit(False)
    )
    spam_rows = [
        (f"http://a.test/offers/{number}", True if number else None)
        for number in range(20)
    ]
    rows = spam_rows + [(f"http://a.test/help/{number}", False) for number in range(20)]
    pages = (
        create_small_df(spark, rows, "url string, bad boolean")
        .union(clean_df)
        .withColumn("page_id", F.col("url"))
    )
    verdicts = tree.judge(pages, (), F.col("bad"))
    counts = verdicts.groupBy("template", "verdict").count()
    assert sorted(map(tuple, counts.collect())) == [
        ("/offers/{n}", "block", 20),
        ("/{help,news}/{n}", "allow", clean_pages + 20),
    ]


def test_siblings_with_equal_counts_are_tested_individually_and_unlabelled_siblings_are_not_merged(
    spark, tree
):
    labels = {
        **dict.fromkeys("ghijklmnopqr", [True] * 2 + [False] * 3),
        **dict.fromkeys(
            [letter * 2 for letter in "ghijklmnopqr"], [True] * 4 + [False]
        ),
        **dict.fromkeys("yz", [None] * 5),
    }
    rows = [
        (f"http://a.test/{name}/{number}", is_bad)
        for name in labels
        for number, is_bad in enumerate(labels[name])
    ]
    templates = {
        row.template for row in get_verdicts_by_page(spark, rows, tree=tree).values()
    }
    assert templates == {"/{g,gg,h,hh,i,ii,j,jj,...}/{n}", "/y/{n}", "/z/{n}"}


@pytest.mark.parametrize("folders", [2, 1500])
def test_last_path_segment_separates_spam_from_clean_pages_at_any_depth(spark, folders):
    prefix = "/forum" * folders + "/user"
    user_urls = [
        f"http://a.test{prefix}/{first}{second}"
        for first in "ghijk"
        for second in "mnopq"
    ]
    rows = [
        (f"{user_url}/{page}", page == "ads")
        for user_url in user_urls
        for page in ("ads", "posts")
    ]
    verdicts = get_verdicts_by_page(spark, rows)
    assert {
        (is_bad, verdicts[url].verdict, verdicts[url].template) for url, is_bad in rows
    } == {
        (True, "block", f"{prefix}/*/ads"),
        (False, "allow", f"{prefix}/*/posts"),
    }


def test_results_are_independent_of_task_size(spark):
    rng = random.Random(1)
    segments = ["", "g", "g-h", "é", "7", *"ijklmnopqrstuvwxyz"]
    rows = []
    for number in range(600):
        path = rng.choices(
            segments,
            [20 if segment == "g" else 1 for segment in segments],
            k=rng.randint(1, 6),
        )
        is_bad = (
            None
            if "z" in path
            else rng.random() < (0.95 if path[0] in ("i", "j") else 0.1)
        )
        rows.append(
            (
                f"http://{'a' if number % 30 else 'b'}.test/{'/'.join(path)}?{number}",
                is_bad,
            )
        )
    assert get_verdicts_by_page(
        spark, rows, tree=TemplateTree(max_task_shapes=300)
    ) == get_verdicts_by_page(spark, rows)


def test_smoothing_purity_towards_parent_prevents_blocking_on_single_label(spark):
    rows = [
        ("http://tiny.test/x", True),
        *[(f"http://big.test/{number}", False) for number in range(9)],
    ]
    verdict = get_verdicts_by_page(spark, rows)["http://tiny.test/x"]
    host_purity = (1 + 2 * 0.1) / 3
    assert (verdict.purity, verdict.verdict) == (
        pytest.approx((1 + 2 * host_purity) / 3),
        "allow",
    )


def test_longest_matching_rule_overrides_shorter_rules_and_tree(spark):
    rules = [UrlRule("block", "test", "/1"), UrlRule("allow", "a.test", "/12")]
    rows = [
        (f"http://www.a.test/{number}", None)
        for number in (12, 13, 13, 14, 15, 16, 17, 18, 19, 20)
    ]
    verdicts = get_verdicts_by_page(spark, [*rows, (None, None)], rules)
    assert [
        verdicts[f"http://www.a.test/{number}"][3:5] for number in (12, 13, 20)
    ] == [
        ("a.test/12", "allow"),
        ("test/1", "block"),
        (None, "block"),
    ]
    assert verdicts[None][1:4] == ("", "", None)


def test_looks_like_spam_detects_keywords_and_symbol_runs(spark):
    pages = create_small_df(
        spark,
        [(None,), ("<p>Online CASINO</p>",), ("alphabets",), ("win$$$ " * 10,)],
        "html string",
    )
    assert [row[0] for row in pages.select(looks_like_spam("html")).collect()] == [
        None,
        True,
        False,
        True,
    ]
