"""Synthetic labelled findings, to bootstrap a model for teams with no reviewed findings of their own.

Every value is generated from a hash of the row ID; none is a real credential. Each kind of value is
combined with each kind of name and file path, and labelled as a human reviewer would label it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtoll.llm.secret_candidates import (
    CONTEXT_CHARS,
    CREDENTIAL_WORDS,
    PASSWORD_WORDS,
)
from roadtoll.llm.secret_scan import DICTIONARY, NON_SECRET_WORDS
from roadtoll.llm.storage import store

_NAME_PREFIXES = ("", "", "", "api_", "access_", "client_", "db_", "x-", "session.")
_NAME_SUFFIXES = ("", "", "", "", "", "_prod", "2")

# Line templates for a value (V) with a name (N), without a name, and inside a URL.
_NAMED_TEMPLATES = (
    'N = "V"',
    "N = 'V'",
    "N=V",
    'N="V"',
    "N: V",
    '"N": "V",',
    "N V",
    "<N>V</N>",
    "--N V",
    "N = V;",
)
_UNNAMED_TEMPLATES = ("V", "V", "V", *_NAMED_TEMPLATES[:6])
_URL_TEMPLATES = (
    "postgres://N:V@db.example.com/app",
    "url=https://N:V@example.org/",
    'dsn: "redis://:V@localhost:6379"',
)

_REFERENCE_TEMPLATES = (
    "${%s}",
    "{{ %s }}",
    "<your %s>",
    "os.environ[",
    "get_%s()",
    "self.%s",
    "%s",
    "new_%s",
    "********",
)
_PLAIN_VALUES = (
    "true",
    "False",
    "None",
    "null",
    "yes",
    "required",
    "string",
    "jdbc:postgresql",
    "mongodb+srv",
    "v1.2",
)
_PLACEHOLDERS = (
    "your_%s_here",
    "YOUR-%s-GOES-HERE",
    "${%s_VALUE}",
    "example_%s_123",
    "xxxxxxxxxxxx%s",
    "config.%s",
)
_SPECIAL_CHAR_SETS = ("!#@%*,;&$?", "!#@%*_.^~-")
_PATHS = {
    "plain": ("", "", "crawl", "src/app/main.py", "forum/thread/81", "notes.txt"),
    "settings": (".env", "config/production.yml", "deploy/settings.json"),
    "example": ("tests/test_login.py", "docs/quickstart.md", "examples/client.js"),
    "checksums": ("package-lock.json", "vendor/checksums.txt"),
}


def _random_index(salt: str, n_choices: int) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n_choices)).cast("int")


def _random_choice(salt: str, choices: Sequence[object]) -> Column:
    return F.array(*map(F.lit, choices))[_random_index(salt, len(choices))]


def _random_hex(salt: str) -> Column:
    return F.sha2(F.concat(F.lit(salt), F.col("id")), 512)


def _random_string(
    salt: str, alphabet: str, min_length: int, max_length: int
) -> Column:
    characters = F.regexp_replace(
        F.base64(F.unhex(_random_hex(salt))), f"[^{alphabet}]", ""
    )
    return F.left(
        characters, min_length + _random_index(salt, max_length - min_length + 1)
    )


def _random_word(salt: str) -> Column:
    return F.split(F.lit(" ".join(DICTIONARY)), " ")[
        _random_index(salt, len(DICTIONARY))
    ]


def _random_prose(salt: str) -> Column:
    return F.regexp_replace(
        F.lower(_random_string(salt, "A-Za-z", 0, CONTEXT_CHARS)), "[jqxzk]+", " "
    )


def _values() -> dict[str, list[Column]]:
    words = [_random_word(f"word {index}") for index in range(3)]
    hex_digest = F.left(
        _random_hex("value"), _random_choice("hex length", (32, 40, 48, 64))
    )
    return {
        "key": [
            _random_string("value", "A-Za-z0-9", 20, 64),
            _random_string("value", "A-Za-z0-9+/", 32, 64),
            _random_string("value", "A-Z0-9", 20, 32),
            F.concat(
                _random_string("prefix", "a-z", 2, 4),
                _random_choice("joint", "_-"),
                _random_string("value", "A-Za-z0-9", 24, 48),
            ),
        ],
        "digest": [
            hex_digest,
            hex_digest,
            F.upper(hex_digest),
            F.regexp_replace(
                _random_hex("value"),
                r"(.{8})(.{4})(.{4})(.{4})(.{12}).*",
                "$1-$2-$3-$4-$5",
            ),
        ],
        "password": [
            F.concat(
                _random_string("value", "A-Za-z0-9", 8, 14),
                _random_choice("sign", "!#@%*"),
                _random_index("digits", 100),
            ),
            F.concat(
                F.initcap(_random_string("value", "a-z", 5, 9)),
                _random_index("digits", 9000) + 1000,
                _random_choice("sign", "!#@%*"),
            ),
            *[
                F.translate(
                    _random_string("value", "A-Za-z0-9+/", 4, 20),
                    "+/ABCDabcd",
                    special_chars,
                )
                for special_chars in _SPECIAL_CHAR_SETS
            ],
            _random_string("value", "A-Za-z0-9", 6, 16),
            F.concat(
                _random_string("value", "a-z", 3, 9), _random_index("digits", 1000)
            ),
        ],
        "words": [
            _random_string("value", "a-z", 3, 20),
            F.concat_ws(
                " ", _random_string("value", "a-z", 3, 9), _random_prose("phrase")
            ),
        ],
        "harmless": [
            F.replace(
                _random_choice("placeholder", _REFERENCE_TEMPLATES),
                F.lit("%s"),
                _random_choice("what", CREDENTIAL_WORDS),
            ),
            F.concat(F.lit("$"), F.upper(F.concat_ws("_", *words[:2]))),
            _random_choice(
                "placeholder", [*_PLAIN_VALUES, words[0], F.initcap(words[0])]
            ),
            _random_index("digits", 5000).cast("string"),
            F.left(
                F.regexp_replace(_random_hex("value"), "[a-f]", ""),
                8 + _random_index("digits", 16),
            ),
            F.concat(
                words[0],
                F.initcap(words[1]),
                F.initcap(words[2]),
                _random_choice("tail", ("", "V2", "64")),
            ),
            F.upper(F.concat_ws("_", *words)),
            F.concat_ws("/", *words),
            F.concat_ws(
                "-",
                _random_index("year", 40) + 1990,
                _random_index("month", 3) + 10,
                *words[:2],
            ),
            F.replace(
                _random_choice("placeholder", _PLACEHOLDERS),
                F.lit("%s"),
                _random_choice("what", CREDENTIAL_WORDS),
            ),
            F.concat_ws(
                "-",
                _random_string("value", "a-z", 4, 12),
                _random_string("prefix", "a-z", 4, 12),
            ),
        ],
    }


def starter_findings(spark: SparkSession, rows: int = 16_000) -> DataFrame:
    """Generate synthetic findings in the schema ``SecretModel.train`` expects. Reviewed findings can be appended."""
    values = {
        kind: _random_choice("form", variants) for kind, variants in _values().items()
    }
    names = {
        "credential": _random_choice(
            "name", [word for word in CREDENTIAL_WORDS if word not in PASSWORD_WORDS]
        ),
        "password": _random_choice("name", PASSWORD_WORDS),
        "public": _random_choice("name", NON_SECRET_WORDS),
        **dict.fromkeys(["user", "none"], _random_string("name", "a-z", 3, 9)),
    }
    paths = {kind: _random_choice("path", choices) for kind, choices in _PATHS.items()}

    def select_by_kind(kind_col: str, options: dict[str, Column]) -> Column:
        return F.coalesce(
            *[
                F.when(F.col(kind_col) == name, option)
                for name, option in options.items()
            ]
        )

    kinds_df = spark.range(rows, numPartitions=1).withColumns(
        {
            "value_kind": _random_choice(
                "value kind", [*values, "password", "harmless"]
            ),
            "name_kind": _random_choice("name kind", [*names, "password", "none"]),
            "path_kind": _random_choice("path kind", [*paths, "plain", "plain"]),
        }
    )
    templates = {
        "user": _random_choice("layout", _URL_TEMPLATES),
        "none": _random_choice("layout", _UNNAMED_TEMPLATES),
    }
    name = F.concat(
        _random_choice("prefix", _NAME_PREFIXES),
        select_by_kind("name_kind", names),
        _random_choice("suffix", _NAME_SUFFIXES),
    )
    line = F.replace(
        F.coalesce(
            select_by_kind("name_kind", templates),
            _random_choice("layout", _NAMED_TEMPLATES),
        ),
        F.lit("N"),
        name,
    )
    is_secret = """
        CASE value_kind
            WHEN 'key' THEN name_kind != 'public' AND (name_kind != 'none' OR path_kind != 'checksums')
            WHEN 'digest' THEN name_kind NOT IN ('public', 'none')
            WHEN 'password' THEN name_kind NOT IN ('public', 'none') AND path_kind != 'example'
            WHEN 'words' THEN path_kind != 'example'
                AND (name_kind = 'user' OR name_kind = 'password' AND line RLIKE '["\\'>]V')
            ELSE false
        END"""
    before, after = (F.substring_index("line", "V", side) for side in (1, -1))
    findings = kinds_df.withColumn("line", line).select(
        select_by_kind("value_kind", values).alias("candidate"),
        F.right(
            F.concat_ws(" ", _random_prose("before"), before), F.lit(CONTEXT_CHARS)
        ).alias("before"),
        F.left(
            F.concat_ws(" ", after, _random_prose("after")), F.lit(CONTEXT_CHARS)
        ).alias("after"),
        select_by_kind("path_kind", paths).alias("path"),
        F.expr(is_secret).alias("is_secret"),
    )
    # Materialize, or Spark would inline all these expressions into a downstream filter and fail to compile it.
    return store(findings)
