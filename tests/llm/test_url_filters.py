"""Test token-indexed URL filtering against brute-force matching of every rule on every URL."""

import random
import re

import pytest
from starforge.llm.url_filters import index_rules, apply_url_rules, create_rules_df
from tests.support import assert_rows, frame

pytestmark = pytest.mark.usefixtures("without_python")

PAGES_SCHEMA = "page_id long, url string"


def matches_url_pattern(pattern, host, path):
    def to_regex(part):
        boundary = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
        return "".join({"*": ".*", "^": boundary}.get(c, re.escape(c)) for c in part)

    rule_host, slash, rule_path = pattern.partition("/")
    host_match = re.fullmatch(rf"(.*\.)?{to_regex(rule_host.lower())}", host, re.S)
    return host_match and re.match(to_regex(slash + rule_path), path, re.S)


def test_verdicts_match_brute_force_on_random_rules(spark):
    rng = random.Random(1)

    def random_string(parts, max_parts):
        return "".join(rng.choices(parts, k=rng.randint(1, max_parts)))

    hosts = ["a", "bb", "c1", ".", "-"]
    paths = ["x", "Yy", "1", "/", ".", "(", "$", "\\"]
    rules = [
        (
            random_string([*hosts, "*", "^"], 3)
            + rng.choice(["", "/" + random_string([*paths, "*", "^"], 3)]),
            rng.choice(["allow", "block"]),
            rng.randint(0, 1),
        )
        for _ in range(300)
    ]
    urls = [
        (random_string(hosts, 4), "/" + random_string(paths, 4)) for _ in range(600)
    ]
    urls.append(("a", "/" + "x/" * 20_000))
    expected = []
    for page_id, url in enumerate(urls):
        matches = [
            (p, len(r), v == "allow", r, v)
            for r, v, p in rules
            if matches_url_pattern(r, *url)
        ]
        expected.append((page_id, *(max(matches)[3:] if matches else (None, "block"))))

    pages = frame(
        spark, PAGES_SCHEMA, [(n, f"http://{h}{p}") for n, (h, p) in enumerate(urls)]
    )
    actual = apply_url_rules(pages, create_rules_df(spark, rules), default="block")
    assert_rows(actual.select("page_id", "pattern", "verdict"), expected)


def test_rules_are_indexed_by_rarest_complete_token(spark):
    tokens = frame(
        spark, "token string", [(t,) for t in ["", "org", "org", "", "site", "en"] * 2]
    )
    expected = {
        "site.org/": "site",
        "org/en/rare": "en",
        "org/rare/": "rare",
        "*rare*": "",
    }
    rules = create_rules_df(
        spark, [(None, "block", 0), *[(rule, "block", None) for rule in expected]]
    )
    assert_rows(index_rules(rules, tokens).select("pattern", "token"), expected.items())
