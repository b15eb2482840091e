"""Test URL parsing and rules on hand-written cases, and the tree model on held-out hosts. All URLs are synthetic."""

import math
import random
import re
from collections import Counter
from urllib.parse import urlsplit

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from roadtoll.llm import queries, trees
from roadtoll.llm.url_filter import ALLOW, BLOCK, UrlModel, UrlRule, classify_urls
from tests.helpers import assert_same_rows, frame, get_physical_plan, rows
from tests.llm.corpus import generate_text

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "tie.net"),
    UrlRule(BLOCK, "tie.net"),
]


def generate_labelled_urls(seed, count):
    """Yield (url, blocked) pairs. Each blocked URL has one signal: its host, a keyword, its query or its suffix."""
    rng = random.Random(seed)
    for _ in range(count):
        subdomain, *path = generate_text(rng.random(), rng.randint(1, 5)).split()
        suffix = rng.choice(["com", "org", "net"])
        query = "?page=2" * rng.randrange(2)
        category = rng.randrange(9)
        subdomain = rng.choice(
            [subdomain, f"{subdomain}-{generate_text(subdomain, 1)}"]
        )
        if category == 0:
            subdomain = f"{rng.getrandbits(48):x}"
        if category == 1:
            query = "?" + "&".join(
                f"{key}={rng.randrange(99)}" for key in "abcde"[: rng.randint(3, 5)]
            )
        if category == 2:
            suffix = "bad"
        if category == 3:
            subdomain = (
                rng.choice(["casino", "spam", "pills"]) + rng.choice(".-") + subdomain
            )
        yield f"https://{subdomain}.example.{suffix}/{'/'.join(path)}{query}", category < 4


@pytest.fixture(scope="module")
def untrained(spark):
    return UrlModel.train(
        frame(spark, LABELLED_URLS_SCHEMA, [(None, True), ("http://a/", None)])
    )


def test_classifies_held_out_urls_without_python_udfs(spark):
    model = UrlModel.train(
        frame(spark, LABELLED_URLS_SCHEMA, list(generate_labelled_urls(1, 3000))),
        max_training_rows=1500,
    )
    classified_df = classify_urls(
        frame(spark, LABELLED_URLS_SCHEMA, list(generate_labelled_urls(2, 1000))), model
    )
    assert (
        sum(
            blocked == (verdict == BLOCK)
            for blocked, verdict in rows(classified_df.select("blocked", "verdict"))
        )
        >= 980
    )
    assert not re.search("Python|Arrow|UDF", get_physical_plan(classified_df))


def test_url_verdicts_applies_rules_and_falls_back_to_model_on_unseen_hosts(spark):
    training_rows = list(generate_labelled_urls(1, 3000))
    training_hosts = {urlsplit(url).netloc for url, _ in training_rows}
    labels = {
        url: blocked
        for url, blocked in generate_labelled_urls(2, 1500)
        if urlsplit(url).netloc not in training_hosts
    }
    subdomain_labels = {
        "red-cross": False,
        "my-library": False,
        "casino": True,
        "spam": True,
    }
    labels |= {
        f"https://{subdomain}.example.net/": blocked
        for subdomain, blocked in subdomain_labels.items()
    }
    hosts = ["example.org", "a.example.org", "borg", "org", "x.com"]
    paths = ["", "/es/", "/en/12", "/fr/1", "/de/", "/de"]
    urls = [*labels, *(f"http://{host}{path}" for host in hosts for path in paths)]
    pages_df = frame(spark, "page_id int, url string", list(enumerate(urls)))
    rules = {
        "example.org/en/1": BLOCK,
        "example.org/es/": BLOCK,
        "com/fr/": ALLOW,
        "com/de/": BLOCK,
        "org/": ALLOW,
    }

    confusion_matrix = Counter()
    for page_id, host, path, rule, verdict, _ in rows(
        queries.url_verdicts(
            pages_df, frame(spark, LABELLED_URLS_SCHEMA, training_rows)
        )
    ):
        host_suffixes = [
            host.split(".", n_skipped)[-1] for n_skipped in range(host.count(".") + 1)
        ]
        assert (host, path) == urlsplit(urls[page_id])[1:3]
        assert rule == next(
            (
                prefix
                for prefix in rules
                if any((suffix + path).startswith(prefix) for suffix in host_suffixes)
            ),
            None,
        )
        assert verdict == rules.get(rule, verdict)
        assert subdomain_labels.get(
            host.removesuffix(".example.net"), verdict == BLOCK
        ) == (verdict == BLOCK)
        if rule is None:
            confusion_matrix[labels.get(urls[page_id]), verdict] += 1
    assert confusion_matrix[True, BLOCK] >= 9 * max(
        confusion_matrix[True, ALLOW], confusion_matrix[False, BLOCK], 10
    )


def test_features_match_python_reference(spark):
    def entropy(text):
        return -sum(
            n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
        )

    labelled_urls = [
        *generate_labelled_urls(3, 300),
        ("http://a-b.c9.bad/spam/casinos/x.html?a=1&&b#c?d", True),
    ]
    model = UrlModel.train(
        frame(spark, LABELLED_URLS_SCHEMA, labelled_urls), max_training_rows=1
    )
    assert {"bad"} <= set(model.telling_words) <= {"bad", "casino", "pills", "spam"}
    parsed_df = frame(
        spark,
        "url string, host string, path string",
        [(url, *urlsplit(url)[1:3]) for url, _ in labelled_urls],
    )
    folds = dict(rows(parsed_df.select("host", F.pmod(F.hash("host"), F.lit(5)))))
    labels_by_host = {
        host: [
            blocked for url, blocked in labelled_urls if urlsplit(url).netloc == host
        ]
        for host in folds
    }
    block_rates = {
        host: sum(labels) / len(labels) for host, labels in labels_by_host.items()
    }

    def suffix_block_rate(host, depth):
        out_of_fold_hosts = [other for other in folds if folds[other] != folds[host]]
        same_suffix_hosts = [
            other
            for other in out_of_fold_hosts
            if other.split(".")[-depth:] == host.split(".")[-depth:]
        ]
        return (
            sum(map(block_rates.get, same_suffix_hosts))
            + 5 * sum(block_rates.values()) / len(block_rates)
        ) / (len(same_suffix_hosts) + 5)

    for url, features in rows(
        model.suffixes.with_features(parsed_df, ["casino", "spam"]).select(
            "url", "features"
        )
    ):
        _, host, path, query, _ = urlsplit(url)
        segment_counts = [
            len(list(filter(None, text.split(sep))))
            for text, sep in ((host, "."), (path, "/"), (query, "&"))
        ]
        expected = [len(url), len(host), len(path), *segment_counts[:2]]
        expected += [sum(map(str.isdigit, text)) / len(text) for text in (url, host)]
        expected += [
            host.count("-"),
            entropy(url),
            entropy(host),
            segment_counts[2],
            len(query),
            len(path.partition(".")[2]),
        ]
        expected += [
            sum(word in ("casino", "spam") for word in re.split("[^a-z]", text))
            for text in (host, path)
        ]
        assert features == pytest.approx(
            [*expected, suffix_block_rate(host, 1), suffix_block_rate(host, 2)],
            abs=1e-5,
        )


def test_longest_matching_rule_takes_precedence(spark, untrained):
    cases = [
        (
            "https://WWW.Example.ORG/en/12?x=/#y",
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        ("https://example.org/EN/1", "example.org", "/EN/1", "org/", ALLOW),
        ("https://notexample.org/en/1", "notexample.org", "/en/1", "org/", ALLOW),
        ("https://example.org?/en/1", "example.org", "", None, ALLOW),
        ("x://É.borg/a\nb://c#", "É.borg", "/a\nb://c", None, ALLOW),
        (
            "://tie.net/" + "a" * 50_000,
            "tie.net",
            "/" + "a" * 50_000,
            "tie.net/",
            BLOCK,
        ),
        *[(url, "", "", None, ALLOW) for url in ("example.org/en/1", "", None, None)],
    ]
    pages_df = frame(
        spark, "url string, Host int, features int", [(case[0], 1, 2) for case in cases]
    )
    classified_df = classify_urls(pages_df, untrained, RULES)
    assert classified_df.columns == [
        "url",
        "features",
        "host",
        "path",
        "rule",
        "verdict",
        "block_probability",
    ]
    assert_same_rows(rows(classified_df.drop("features", "block_probability")), cases)


def test_empty_input_without_rules_returns_no_rows(spark, untrained):
    assert rows(classify_urls(frame(spark, "url string", []), untrained)) == []


def test_ensemble_sql_matches_mllib_probabilities(spark, monkeypatch):
    fitted_models = []
    original_fit = GBTClassifier.fit
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda *args: fitted_models.append(original_fit(*args)) or fitted_models[0],
    )
    training_df = spark.range(500).selectExpr(
        "array(sin(id) * 1e-5, id % 7) AS features", "id % 3 = 0 AS label"
    )
    ensemble = trees.fit_boosted_trees(training_df, trees=3)
    vectors_df = training_df.select(
        F.expr(ensemble.probability("features")), array_to_vector(F.col("features"))
    )
    scored_df = fitted_models[0].transform(vectors_df.toDF("ours", "features"))
    probabilities_df = scored_df.select(
        "ours", vector_to_array(F.col("probability"))[1]
    )
    assert all(
        actual == pytest.approx(expected) for actual, expected in rows(probabilities_df)
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        sorted(rows(trees.sample_training_rows(spark.range(5000).repartition(n), 100)))
        for n in (1, 5)
    ]
    assert len(samples[0]) == 100
    assert samples[0] == samples[1]
