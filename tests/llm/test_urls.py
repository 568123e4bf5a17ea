"""Test URL rules on hand-written cases and the model on held-out data. All URLs are synthetic."""

import math
import random
import re
from collections import Counter

import pytest

from meritflow import InputError
from meritflow.llm.queries import URL_RULES
from meritflow.llm.urls import (
    LEXICAL_FEATURES,
    Rule,
    UrlModel,
    classify_urls,
    label_by_content,
    label_by_rules,
    parse_urls,
    train_url_model,
)
from tests.llm.corpora import create_documents_df, generate_text

URL_RULE_CASES = {
    "http://A.Example.COM/en/1?x#y": (
        "a.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "x://net/fr/a://b.com/": ("net", "/fr/a://b.com/", "net/fr/", "block"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "http://É.example.net:80/es/\n": ("É.example.net:80", "/es/\n", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def create_pages_df(spark, urls):
    return create_documents_df(spark, enumerate(urls)).withColumnsRenamed(
        {"doc_id": "page_id", "text": "url"}
    )


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate URLs, labelled blocked for a numbered host, rare TLD or many params on a short path."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        host = rng.choice(["news", "library", "shop", f"a{rng.randrange(10**8)}"])
        tld = rng.choice(["example", "example", "example", "invalid"])
        depth = rng.randrange(1, 5)
        n_params = rng.randrange(6)
        url = f"https://{host}.{tld}{'/page' * depth}?{'&'.join(['k=v'] * n_params)}"
        rows.append(
            (url, host[1].isdigit() or tld == "invalid" or n_params > 3 > depth)
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_labelled_urls(1, 3000),
        (None, False),
        ("https://unlabelled.example/", None),
    ]
    labelled_df = spark.createDataFrame(rows, "url string, blocked boolean")
    return train_url_model(labelled_df, max_urls=700, n_trees=6)


def test_longest_matching_rule_takes_precedence(spark):
    untrained_model = train_url_model(
        label_by_rules(create_pages_df(spark, []), URL_RULES)
    )
    results = sorted(
        classify_urls(
            create_pages_df(spark, URL_RULE_CASES), URL_RULES, untrained_model
        ).collect()
    )
    assert [row[1:5] for row in results] == list(URL_RULE_CASES.values())

    tied_rules = [
        Rule("allow", "b.test", "/xy"),
        Rule("allow", "a.b.test"),
        Rule("block", "a.b.test"),
    ]
    (row,) = classify_urls(
        create_pages_df(spark, ["http://a.b.test/xy"]), tied_rules, untrained_model
    ).collect()
    assert (row.rule, row.verdict) == ("a.b.test/", "block")


def test_large_rule_table_and_lexical_features_match_reference(spark):
    def join_random_parts(parts: list[str], separator: str, max_parts: int) -> str:
        return separator.join(rng.choices(parts, k=rng.randint(1, max_parts)))

    rng = random.Random(5)
    labels = [*"abcde", "a-1", "ab"]
    segments = ["", "x", "xy", "7"]
    locations = [
        (join_random_parts(labels, ".", 4), f"/{join_random_parts(segments, '/', 3)}")
        for _ in range(1500)
    ]
    rules = [
        (rng.choice(["allow", "block"]), *location)
        for location in locations[:1200]
        if "." in location[0]
    ]
    urls = [
        (*location, join_random_parts(["k=1", ""], "&", 3))
        for location in locations[1200:]
    ]
    expected_matches, expected_features = [], []
    for host, path, query in urls:
        matches = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[1]}") and path.startswith(r[2])
        ]
        best_match = max(
            ((len(h + p), len(h), h + p, v) for v, h, p in matches),
            default=(None, "allow"),
        )
        expected_matches.append(best_match[-2:])
        url = f"http://{host}{path}?{query}"
        pattern_text_pairs = (("[^.]+", host), ("[^/]+", path), ("-", host))
        expected_features += [
            len(url),
            len(host),
            len(path),
            *(len(re.findall(*pair)) for pair in pattern_text_pairs),
        ]
        expected_features += [
            sum(map(str.isdigit, text)) / len(text) for text in (url, host)
        ]
        expected_features.append(
            -sum(n / len(url) * math.log2(n / len(url)) for n in Counter(url).values())
        )
        expected_features += [query.count("="), len(query)]

    pages_df = create_pages_df(spark, ["http://{}{}?{}".format(*url) for url in urls])
    rules_df = spark.createDataFrame(rules, "verdict string, host string, path string")
    results = sorted(
        classify_urls(pages_df, rules_df, UrlModel(None, rules_df, 0.0)).collect()
    )
    assert [row[3:5] for row in results] == expected_matches
    features_df = parse_urls(pages_df, "page_id").selectExpr(
        "page_id", *LEXICAL_FEATURES.values()
    )
    assert [
        v for row in sorted(features_df.collect()) for v in row[1:]
    ] == pytest.approx(expected_features)


def test_labels_pages_by_visible_text(spark):
    text = generate_text(1, 80)
    blocked_by_html = {
        f"<p>{text}</p><script>casino('<p>')</script><!-- <b> pills -->": False,
        f"<a href='/casino'>{text} adulthood</a>": False,
        f"<p>{text} Casino!</p>": True,
        f"<p>{text.replace(' ', '$$ ')}</p>": True,
        f"<style>{text}</style>too short": True,
        "": True,
        None: None,
    }
    pages_df = create_pages_df(spark, blocked_by_html).selectExpr("url", "url AS html")
    assert dict(label_by_content(pages_df).collect()) == blocked_by_html


def test_unseen_suffixes_and_target_leakage_do_not_cause_blocking(spark):
    rng = random.Random(4)
    noisy_rows = [
        (f"https://{i}.example/", rng.random() < 0.2) for i in range(1000, 2000)
    ]
    labelled_df = spark.createDataFrame(noisy_rows, "url string, blocked boolean")
    trained_model = train_url_model(labelled_df, n_trees=3)
    urls = [
        *(url for url, _ in noisy_rows),
        *(f"https://{i}.invalid/" for i in range(1000, 1200)),
    ]
    assert (
        classify_urls(create_pages_df(spark, urls), [], trained_model)
        .filter("verdict = 'block'")
        .count()
        < 40
    )


def test_lexical_features_of_known_urls(spark):
    parsed_df = parse_urls(
        create_pages_df(spark, ["ab://a-1.b/a/b.a?a=1&b#?&", "aabc", None]), "page_id"
    )
    rows = sorted(parsed_df.selectExpr("page_id", *LEXICAL_FEATURES.values()).collect())
    assert rows[0][1:9] + rows[0][10:] == (25, 5, 6, 2, 2, 1, 2 / 25, 1 / 5, 2, 5)
    assert rows[1][9] == pytest.approx(1.5)
    assert not any(rows[2][1:])


def test_model_classifies_held_out_urls(spark, model):
    held_out = [
        (url.replace("page", "path"), blocked)
        for url, blocked in generate_labelled_urls(2, 500)
    ]
    results = sorted(
        classify_urls(
            create_pages_df(spark, [url for url, _ in held_out]), [], model
        ).collect()
    )
    n_correct = sum(
        (row.verdict == "block") == blocked
        for row, (_, blocked) in zip(results, held_out)
    )
    assert n_correct >= 0.95 * len(held_out)


def test_edge_cases_are_scored_and_rules_override_model(spark, model):
    suspicious_url = "https://a12345678.invalid/"
    pages_df = create_pages_df(
        spark, [None, "", "🎓", "http://a.example/" + "é1" * 100_000, suspicious_url]
    )
    results = classify_urls(
        pages_df.union(pages_df), [Rule("allow", "invalid")], model
    ).collect()
    assert len(results) == 10 and len(set(results)) == 5
    assert all(math.isfinite(row.block_score) for row in results)
    assert max(results).verdict == "allow" and max(results).block_score > 0.5
    assert classify_urls(create_pages_df(spark, []), [], model).collect() == []


def test_save_and_load_preserves_model_scores(spark, model, output, monkeypatch):
    pages_df = create_pages_df(spark, [url for url, _ in generate_labelled_urls(3, 50)])
    with pytest.raises(InputError, match="no complete URL model"):
        UrlModel.load(spark, output)
    model.save(output)
    result_df = classify_urls(pages_df, [], UrlModel.load(spark, output))
    assert sorted(result_df.collect()) == sorted(
        classify_urls(pages_df, [], model).collect()
    )
    monkeypatch.delitem(LEXICAL_FEATURES, "query_length")
    with pytest.raises(InputError, match="other features"):
        UrlModel.load(spark, output)


def test_model_trained_on_single_class_predicts_that_class(spark, output):
    train_url_model(
        label_by_rules(create_pages_df(spark, ["http://a.net/es/"]), URL_RULES)
    ).save(output)
    block_all_model = UrlModel.load(spark, output)
    assert (
        classify_urls(create_pages_df(spark, [None]), [], block_all_model)
        .first()
        .verdict
        == "block"
    )
    with pytest.raises(InputError, match="unknown verdict"):
        Rule("maybe", "com")
