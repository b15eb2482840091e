"""Small test corpora. All text is synthetic, and the edge-case rows are intentional."""

import random

from tests.helpers import frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "digest",
    "key",
    "node",
    "size",
    "kept",
    "path",
    "features",
    "shard",
    "version",
    "a.b",
)

_SYLLABLES = "th er on an re he in ed nd ha at en es ou ti st ing ble é ü".split()


def generate_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_replacements):
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows(first_id=9000, long_words=30_000):
    """Return ``(doc_id, text)`` rows covering null, empty, whitespace-only, tiny, very long and duplicate cases."""
    texts = [
        None,
        None,
        "",
        " \t\n\x0b\x0c\r",
        "x",
        "X",
        "two words",
        "É\xa0é\u2003\N{KANGAROO} \0 \x1c",
    ]
    texts += [generate_text("long", long_words), "ha " * 3000, "z" * 5000]
    unique_id_rows = list(enumerate(texts, first_id))
    duplicate_row = (first_id + 100, generate_text("repeated", 80))
    shared_id_rows = [
        (first_id + 101, generate_text(f"shared id {n}", 60)) for n in range(2)
    ]
    return [
        *unique_id_rows,
        duplicate_row,
        duplicate_row,
        *shared_id_rows,
        *[(None, generate_text(f"no id {n}", 60)) for n in range(2)],
    ]


def create_documents_df(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` or full rows, adding columns that collide with internal names."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    extra_columns = [f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS]
    return (
        frame(spark, DOCUMENTS_SCHEMA, padded_rows)
        .repartition(3)
        .selectExpr("*", *extra_columns)
    )
