"""Test secret detection and redaction. All credentials are synthetic, produced by a seeded random generator."""

import math
import random
import re
import string
from collections import Counter
from itertools import groupby, pairwise

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from roadtoll.llm import secret_scan, trees
from roadtoll.llm.secret_candidates import CANDIDATE_PATTERN, CONTEXT_CHARS
from roadtoll.llm.secret_examples import starter_findings
from roadtoll.llm.secret_scan import (
    SecretModel,
    list_candidates,
    redact_secrets,
    scan_secrets,
)
from tests.helpers import assert_same_rows, frame, get_physical_plan, rows, settings
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text

HEX = "0123456789abcdef"
ALPHANUMERIC = string.ascii_letters + string.digits


def generate_random_string(seed, alphabet, length):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def generate_held_out_lines(seed):
    """Return (line, path, is_secret) examples that are not in the starter training set."""
    digest = generate_random_string(seed, HEX, 40)
    key = generate_random_string(seed, ALPHANUMERIC, 36)
    return [
        (f'token = "{digest}"', "web", True),
        (f"export STORAGE_SECRET={key}", "run.sh", True),
        (f'{{"apiKey": "{key}"}}', None, True),
        (f"Authorization: Bearer {key}", "log", True),
        (f"paste {key} there", "web", True),
        (f"paste {key} there", "yarn.lock", False),
        (f"fixed in commit {digest} today", "web", False),
        (f'"sha1": "{digest}"', "web", False),
        (
            f"order {generate_random_string(seed, string.digits, 16)} was sent",
            "web",
            False,
        ),
        ('password = "your_password_here"', "web", False),
        ("token = getAccessTokenFromCache", "app.js", False),
    ]


@pytest.fixture(scope="module")
def model(spark):
    with settings(spark, {"spark.sql.codegen.fallback": "false"}):
        return SecretModel.train(starter_findings(spark))


def test_random_forest_filters_false_positives_on_held_out_lines(spark, model):
    lines = [line for seed in range(30) for line in generate_held_out_lines(seed)]
    docs = [
        (n, f"{generate_text(n, 20)} {line} {generate_text(-n, 20)}", None, path)
        for n, (line, path, _) in enumerate(lines)
    ]
    scanned_df = scan_secrets(create_documents_df(spark, docs), model)
    counts = {
        n: (n_candidates, n_secrets)
        for n, n_candidates, n_secrets in rows(
            scanned_df.drop("secrets", "redacted_text")
        )
    }
    assert {n_candidates for n_candidates, _ in counts.values()} == {1}
    for is_secret in (True, False):
        is_correct = [
            counts[n][1] == is_secret
            for n, line in enumerate(lines)
            if line[2] == is_secret
        ]
        assert sum(is_correct) >= 0.97 * len(is_correct)
    assert not re.search(
        "Python|Arrow|UDF|hashpartitioning", get_physical_plan(scanned_df)
    )


# Maps each template to the (min length, max length, special characters) of its generated passwords.
PASSWORD_TEMPLATES = {
    'password = "{}"': (8, 16, "!#%"),
    'password   =   "{}"': (8, 16, "!#%"),
    "  db_password:" + " " * 60 + "{}": (8, 16, "!#%"),
    "PGPASSWORD='{}'": (8, 16, ","),
    '"pwd": "{}", "user": "admin"': (8, 16, "; "),
    'passwd = "{}"': (5, 7, "!#%"),
    "<password>{}</password>": (8, 16, "!#%"),
    "login --password {} --verbose": (8, 16, "!#%"),
    "DATABASE_URL=postgres://admin:{}@host/app": (8, 16, "!%@"),
    "postgres://admin:{}@db.example.net:5432/app": (8, 16, "!%"),
    "Server=db;User=app;Password={};Timeout=30": (8, 16, "!#%"),
}
HARMLESS_VALUES = [
    "${DB_PASSWORD}",
    "$SECRET_VALUE",
    "your_password_here",
    "********",
    "null",
    "password",
    "{{pwd}}",
]


def generate_password(seed, min_length, max_length, special_chars):
    rng = random.Random(seed)
    chars = rng.choices(ALPHANUMERIC, k=rng.randint(min_length, max_length) - 1)
    chars.insert(rng.randint(1, 3), rng.choice(special_chars))
    return "".join(chars)


def test_redacts_exactly_the_password_in_each_template(spark, model):
    cases = [
        (
            template,
            generate_password(f"{template} {n}", *PASSWORD_TEMPLATES[template]),
            "[SECRET]",
        )
        for template in PASSWORD_TEMPLATES
        for n in range(40)
    ]
    cases += [
        (template, value, value)
        for template in PASSWORD_TEMPLATES
        for value in HARMLESS_VALUES
    ]
    texts = [
        f"{generate_text(value, 9)}\n{template.format(value)}\n"
        for template, value, _ in cases
    ]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    redacted = dict(rows(redact_secrets(docs_df, model).select("doc_id", "text")))
    mismatches = [
        case
        for n, case in enumerate(cases)
        if redacted[n].split("\n")[1] != case[0].format(case[2])
    ]
    false_negatives = Counter(
        template for template, value, expected in mismatches if expected != value
    )
    assert (
        max(false_negatives.values(), default=0) <= 4
        and len(mismatches) - false_negatives.total() <= 4
    ), mismatches


def test_candidates_match_value_boundaries(spark):
    cases = {
        'token:\t\t"a\\", b; c" rest': ['a\\", b; c'],
        "conf['secret'] => 'x' and key := y, pwd == z;": ["x", "y", "z"],
        'password = "never closed': ["never"],
        'password = "" and author: me': [],
        "<Password kind='plain'>\n  two words\n</Password><key><a/></key>": [
            "two words"
        ],
        "run --api-key 'k 1' --token --quiet -pass p;q": ["k 1", "p;q"],
        "AUTH_URL=https://me:p@ss@example.com:80/a@b": ["p@ss"],
        "example.com/?user=bob&password=abc&next=1": ["bob&password", "abc"],
        "name =      12345678, short=1234567": ["12345678"],
    }
    candidates = rows(
        list_candidates(create_documents_df(spark, list(enumerate(cases)))).select(
            "doc_id", "candidate"
        )
    )
    assert {
        text: [value for doc_id, value in candidates if doc_id == i]
        for i, text in enumerate(cases)
    } == cases


def test_features_match_python_reference(spark):
    def compute_expected_features(value):
        def char_ratio(charset):
            return sum(char in charset for char in value) / len(value)

        n_runs = len(
            list(
                groupby(
                    value, lambda char: (char.islower(), char.isupper(), char.isdigit())
                )
            )
        )
        n_repeats = sum(left == right for left, right in pairwise(value))
        entropy = -sum(
            char_ratio(char) * math.log2(char_ratio(char)) for char in set(value)
        )
        ratios = map(
            char_ratio, [string.digits, string.ascii_uppercase, string.hexdigits, "!_"]
        )
        n_char_classes = sum(
            char_ratio(charset) > 0
            for charset in (
                string.ascii_lowercase,
                string.ascii_uppercase,
                string.digits,
                "!",
            )
        )
        word_coverage = 4 * value.lower().count("user") / len(value)
        return [
            len(value),
            (n_runs - 1) / len(value),
            n_repeats / len(value),
            *ratios,
            entropy,
            word_coverage,
            n_char_classes,
            0,
        ]

    # Flags: assigned, enclosed, in a URL, password; three path types; credential and public keywords, adjacent or nearby.
    context_features = {
        ('dbPassword = "', '" id', ".env"): [1, 1, 0, 1, 1, 0, 0, 1, 1, 0, 1],
        ("a token at ftp://me:", "@host", "docs/a"): [1, 0, 1, 1, 0, 1, 0, 0, 1, 0, 0],
        ("monkey commit ", "", "yarn.lock"): [0, 0, 0, 0, 0, 0, 1, 0, 0, 1, 1],
    }
    cases = [
        (generate_random_string(n, [*"aaZ9f!_", "User"], 1 + n), *context)
        for n in range(20)
        for context in context_features
    ]
    findings_df = frame(
        spark, "candidate string, before string, after string, path string", cases
    )
    features = secret_scan._extract_features(
        F.struct("candidate", "before", "after"), F.col("path"), ["user"]
    )
    for (value, *context), (actual,) in zip(
        cases, rows(findings_df.select(features)), strict=True
    ):
        assert actual == pytest.approx(
            [*compute_expected_features(value), *context_features[tuple(context)]]
        )


def test_forest_sql_averages_tree_votes(spark, monkeypatch):
    fitted_models = []
    original_fit = RandomForestClassifier.fit
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda *args: fitted_models.append(original_fit(*args)) or fitted_models[0],
    )
    training_df = spark.range(200).selectExpr(
        "array(sin(id) * 1e-5, id % 7) AS features", "id % 3 = 0 AS label"
    )
    forest = trees.fit_forest(training_df, trees=3)
    for features, probability in rows(
        training_df.select("features", F.expr(forest.probability("features")))
    )[::5]:
        assert probability == pytest.approx(
            sum(
                tree.predict(Vectors.dense(features)) for tree in fitted_models[0].trees
            )
            / 3
        )


def test_redacts_secrets_assigned_to_long_variable_names(spark, model):
    cases = []
    for seed in range(10):
        # Both values are synthetic test data.
        digest = generate_random_string(seed, HEX, 40)
        password = f"{generate_random_string(seed, ALPHANUMERIC, 11)}!{seed}"
        cases += [
            ("DATABASE_PASSWORD={}", password, "[SECRET]"),
            ("export SMTP_SERVER_PASSWORD='{}'", password, "[SECRET]"),
            ('GITHUB_ACCESS_TOKEN = "{}"', digest, "[SECRET]"),
            ("service_client_secret: {}", digest, "[SECRET]"),
            ("RELEASE_COMMIT_HASH={}", digest, digest),
        ]
    docs_df = create_documents_df(
        spark,
        [(n, template.format(value)) for n, (template, value, _) in enumerate(cases)],
    )
    redacted = dict(rows(redact_secrets(docs_df, model).select("doc_id", "text")))
    mismatches = [
        redacted[n]
        for n, (template, _, expected) in enumerate(cases)
        if redacted[n] != template.format(expected)
    ]
    assert len(mismatches) == 0, mismatches


def test_candidate_context_is_surrounding_text_on_same_line(spark):
    # Closely spaced synthetic values, with and without separators.
    fragments = [
        "DATABASE_PASSWORD=",
        "a=12345678",
        ":abcdefgh",
        " ",
        " ",
        "\n",
        "\N{KANGAROO}",
        generate_random_string(0, HEX, 50),
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=40)) for seed in range(30)
    ] + [":12345678 " * 12]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    expected = []
    for doc_id, delimited_text in rows(
        docs_df.select(
            "doc_id", F.regexp_replace("text", CANDIDATE_PATTERN, "|${lead}|${value}|")
        )
    ):
        segments = delimited_text.split("|")
        for i in range(2, len(segments), 3):
            prefix = re.sub(r"\s+", " ", segments[i - 1])
            before = "".join([*segments[: i - 1], prefix])[-CONTEXT_CHARS:]
            after = "".join(segments[i + 1 :])[:CONTEXT_CHARS]
            expected.append(
                (doc_id, segments[i], before.split("\n")[-1], after.split("\n")[0])
            )
    assert_same_rows(rows(list_candidates(docs_df).drop("path")), expected)


def test_locates_and_redacts_secrets_throughout_long_text(spark, model):
    values = [generate_random_string(n, HEX, 40) for n in range(37)]
    text = "".join(
        f'\N{KANGAROO} {generate_text(n, 400)} 1234567812345678\ntoken = "{key}"'
        for n, key in enumerate(values)
    )
    (result,) = scan_secrets(create_documents_df(spark, [(1, text)]), model).collect()
    assert [
        text[secret.start : secret.start + secret.length] for secret in result.secrets
    ] == values
    assert (result.n_candidates, result.redacted_text) == (
        74,
        re.sub("|".join(values), "[SECRET]", text),
    )


def test_redaction_preserves_edge_case_rows_and_other_columns(spark, model):
    leaked_secret = f"secret={generate_random_string(0, ALPHANUMERIC, 40)}"
    docs_df = create_documents_df(
        spark, [*make_edge_case_rows(), (1, leaked_secret), (1, leaked_secret)]
    )
    redacted_df = redact_secrets(docs_df, model, mask="*")
    assert redacted_df.dtypes == docs_df.dtypes
    assert_same_rows(
        rows(redacted_df), rows(docs_df.replace(leaked_secret, "secret=*"))
    )
    assert rows(scan_secrets(create_documents_df(spark, []), model, path=None)) == []


def test_model_learns_from_custom_labels(spark):
    docs_df = create_documents_df(
        spark,
        [
            (
                n,
                f"token: {generate_random_string(n, HEX, 32)}",
                None,
                ["tests/", "app/"][n % 2],
            )
            for n in range(200)
        ],
    )
    labelled_df = list_candidates(docs_df.filter("doc_id < 100")).withColumn(
        "is_secret", F.col("path") == "app/"
    )
    flagged_df = scan_secrets(
        docs_df.filter("doc_id >= 100"), SecretModel.train(labelled_df)
    ).filter("n_secrets = 1")
    assert sorted(rows(flagged_df.select("doc_id"))) == [
        (n,) for n in range(101, 200, 2)
    ]
    assert (
        scan_secrets(docs_df, SecretModel.train(labelled_df.limit(0)))
        .filter("n_secrets > 0")
        .isEmpty()
    )
