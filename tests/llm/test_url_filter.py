from __future__ import annotations

import math
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reloadable.llm.kernels.segmenter import Segmenter
from reloadable.llm.queries import URL_RULES
from reloadable.llm.url_filter import UrlRule, fit_segmenter, classify_urls
from tests.llm.support import collect_by_id, make_documents_df, add_conflicting_columns
from tests.support import bag

# All URLs in this module are synthetic test data.
PAGES_SCHEMA = "page_id BIGINT, url STRING"
COUNTS = {"a": 5, "ab": 40, "ba": 9, "abc": 3, "c": 1}


def cost_of(words: list[str]) -> float:
    log_total = math.log(sum(COUNTS.values()) + 2)
    return sum(
        log_total - math.log(COUNTS.get(word, 10 ** -len(word))) for word in words
    )


@settings(deadline=None)
@given(st.text("abcx", min_size=1, max_size=8))
def test_viterbi_finds_minimum_cost_segmentation(name):
    splits = []
    for cuts in product([False, True], repeat=len(name) - 1):
        boundaries = [
            0,
            *(position for position, cut in enumerate(cuts, 1) if cut),
            len(name),
        ]
        splits.append([name[start:end] for start, end in pairwise(boundaries)])
    segments = Segmenter(COUNTS).split(name)
    assert "".join(segments) == name
    assert cost_of(segments) == pytest.approx(min(map(cost_of, splits)))


@pytest.fixture(scope="module")
def segmenter(spark):
    text = (
        "Best lucky bonus, daily garden news; city roads and the alphabet. Test shop! "
        * 50
    )
    return fit_segmenter(
        add_conflicting_columns(make_documents_df(spark, [text, None, ""]))
    )


def test_names_are_split_into_corpus_words_and_seeds(segmenter):
    assert segmenter.split("bestcasinobonus") == ["best", "casino", "bonus"]
    assert segmenter.split("cityroadsqwzx") == ["city", "roads", "qwzx"]


def test_parses_host_and_path_and_applies_rules(spark, segmenter):
    long_part = "x" * 50_000
    cases = [
        (
            "HTTP://WWW.Example.ORG/es/A?b#c",
            "www.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        ("a://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
        ("a://anexample.org/es/", "anexample.org", "/es/", "org/", "allow"),
        ("a://casino.com/fr/x://y", "casino.com", "/fr/x://y", "com/fr/", "allow"),
        ("a://com/de/\n", "com", "/de/\n", "com/de/", "block"),
        ("a://Étest.com/DE/", "Étest.com", "/DE/", None, "allow"),
        ("a://shop.org?x=/", "shop.org", "", None, "allow"),
        ("a://me@shop.org:80/", "me@shop.org:80", "/", None, "allow"),
        (f"a://{long_part}/{long_part}", long_part, f"/{long_part}", None, "allow"),
        *((url, "", "", None, "allow") for url in ("example.org/es/", "", None, None)),
    ]
    pages = add_conflicting_columns(
        spark.createDataFrame([(None, case[0]) for case in cases], PAGES_SCHEMA)
    )
    classified = classify_urls(pages, segmenter, URL_RULES).select(
        "host", "path", "rule", "verdict"
    )
    assert bag(classified) == bag([case[1:] for case in cases])


def test_learns_words_associated_with_seeds_or_known_hosts(spark, segmenter):
    seed_hosts = [
        f"lucky{seed}bonus" for seed in ("casino", "poker", "slots", "bets", "jackpot")
    ]
    known_hosts = ["shopzz", "bestzz", "dailyzz", "newszz", "zzgarden"]
    benign_words = "best daily garden news city roads alphabet shop".split()
    benign_hosts = ["".join(pair) for pair in product(benign_words, repeat=2)][::2] + [
        "zorbetq"
    ]
    hosts = [
        *seed_hosts,
        "bonuslucky",
        *known_hosts,
        "zz",
        *benign_hosts,
        *["citynews"] * 40,
    ]
    pages = spark.createDataFrame(
        [(i, f"x://{h}.test/a") for i, h in enumerate(hosts)], PAGES_SCHEMA
    )
    labels = spark.createDataFrame(
        [(f"{h}.TEST", True) for h in known_hosts], "host STRING, unwanted BOOLEAN"
    )
    classified = collect_by_id(
        classify_urls(pages, segmenter, known_hosts=labels), "page_id"
    )
    blocked_hosts = {
        hosts[page_id] for page_id, row in classified.items() if row.verdict == "block"
    }
    assert blocked_hosts == {*seed_hosts, "bonuslucky", *known_hosts, "zz"}


def test_empty_table_and_invalid_rule(spark):
    segmenter = fit_segmenter(make_documents_df(spark, []))
    assert classify_urls(spark.createDataFrame([], PAGES_SCHEMA), segmenter).isEmpty()
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("maybe", "org")
