"""Extract candidate credentials from text, along with their surrounding context.

A match is a prefix (the ``lead`` group), such as `` = "``, followed by the value. If the name contains a credential
keyword, the value may be any length, and a quoted value extends to its closing quote. Otherwise a minimum length applies.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadtoll.llm.expressions import let

# Keywords that indicate a password, and keywords that indicate any credential.
PASSWORD_WORDS = ("pass", "passphrase", "passwd", "password", "pwd")
CREDENTIAL_WORDS = (
    "auth",
    "bearer",
    "credential",
    "key",
    *PASSWORD_WORDS,
    "secret",
    "token",
)

# Number of characters on each side of a candidate to search for context keywords.
CONTEXT_CHARS = 40

# A candidate with its name and prefix takes at least five characters, so this many neighbours fill the context.
_CONTEXT_NEIGHBOURS = math.ceil(CONTEXT_CHARS / 5)

_CREDENTIAL_NAME_PATTERN = (
    rf"(?i:{'|'.join(CREDENTIAL_WORDS)})(?:s|[_.A-Z0-9-][\w.-]{{0,{CONTEXT_CHARS}}})?"
)
_ASSIGNMENT_OPERATOR_PATTERN = r"""["']?+\]?+[ \t]*+(?::=|=>|=++|:(?!//))"""
_OPENING_QUOTE_PATTERN = r"""[ \t]*+["']?+"""

_CREDENTIAL_ASSIGNMENT_PATTERN = rf"(?<=\w)(?={_ASSIGNMENT_OPERATOR_PATTERN})(?<={_CREDENTIAL_NAME_PATTERN}){_ASSIGNMENT_OPERATOR_PATTERN}{_OPENING_QUOTE_PATTERN}"
_CLI_FLAG_PATTERN = rf"(?<!\S)-[\w.-]++(?<={_CREDENTIAL_NAME_PATTERN})[ \t]++(?![=:-]){_OPENING_QUOTE_PATTERN}"
_XML_TAG_PATTERN = rf"<[\w:.-]++(?<={_CREDENTIAL_NAME_PATTERN})(?:[ \t][^<>\n]*+)?>\s*+"
_URL_USERINFO_PATTERN = r"://[^\s/:@]*+:"
_ANY_ASSIGNMENT_PATTERN = rf"(?<=[=:]){_OPENING_QUOTE_PATTERN}"

_QUOTED_VALUE_PATTERN = "|".join(
    rf"(?<={quote})(?:[^{quote}\\\n]++|\\.)++(?={quote})" for quote in "\"'"
)
_UNQUOTED_VALUE_PATTERN = r"""(?:[^\s"'<>,;&]++|[,;&](?![\s"']|\z|[\w.-]++[=:]))++"""

# Maps each prefix pattern to its value pattern. The last entry matches a long token that isn't a plain word.
_VALUE_PATTERNS_BY_PREFIX = {
    f"{_CREDENTIAL_ASSIGNMENT_PATTERN}|{_CLI_FLAG_PATTERN}": rf"(?![\w+.-]++://)(?:{_QUOTED_VALUE_PATTERN}|{_UNQUOTED_VALUE_PATTERN})",
    _XML_TAG_PATTERN: r"[^\s<]++(?:[ \t]++[^\s<]++)*+(?=\s*+</)",
    _URL_USERINFO_PATTERN: r"[^\s/@]++(?:@[^\s/@]*+(?=@))*+(?=@)",
    _ANY_ASSIGNMENT_PATTERN: rf"""(?![=:/])(?:(?!://|{_CREDENTIAL_ASSIGNMENT_PATTERN})[^\s"',;<>]){{8,}}+""",
    r"(?<![\w+/-])(?=[\w+/-]{16})": rf"(?!(?:[A-Z]?[a-z]++|[A-Z]++)(?![\w+/-]))[\w+/-]++(?:(?<!{_CREDENTIAL_NAME_PATTERN})={{1,2}})?",
}

# "lead" is group 1. Each prefix ends in an empty group, which "value" backreferences to select the matching pattern.
CANDIDATE_PATTERN = r"(?<!\w(?=\w))(?<lead>{})(?<value>{})".format(
    "|".join(f"(?:{prefix})()" for prefix in _VALUE_PATTERNS_BY_PREFIX),
    "|".join(
        rf"\{group}(?:{value})"
        for group, value in enumerate(_VALUE_PATTERNS_BY_PREFIX.values(), start=2)
    ),
)
_LEAD_GROUP = 1
_VALUE_GROUP = len(_VALUE_PATTERNS_BY_PREFIX) + 2


def _attach_context(values: Column, prefixes: Column, unmatched: Column) -> Column:
    def build_candidate(value: Column, index: Column) -> Column:
        # Concatenate nearby segments, since taking a substring would rescan the text from the start each time.
        preceding = [unmatched[index], F.regexp_replace(prefixes[index], r"\s+", " ")]
        following = []
        for offset in range(1, _CONTEXT_NEIGHBOURS + 1):
            preceding = [
                *(
                    F.get(segments, index - offset)
                    for segments in (unmatched, prefixes, values)
                ),
                *preceding,
            ]
            following = [
                *following,
                *(
                    F.get(segments, index + offset)
                    for segments in (unmatched, prefixes, values)
                ),
            ]
        before = F.substring_index(
            F.right(F.concat_ws("", *preceding), F.lit(CONTEXT_CHARS)), "\n", -1
        )
        after = F.substring_index(
            F.left(F.concat_ws("", *following), F.lit(CONTEXT_CHARS)), "\n", 1
        )
        return F.struct(
            value.alias("candidate"), before.alias("before"), after.alias("after")
        )

    gaps = F.zip_with(
        unmatched, prefixes, lambda text, prefix: F.concat_ws("", text, prefix)
    )
    return F.struct(
        F.transform(values, build_candidate).alias("found"), gaps.alias("gaps")
    )


def find_candidates(text: Column) -> Column:
    """Return a struct of the candidates (``found``) and, if there are any, the text around them (``gaps``).

    Each entry has the ``candidate`` and the context ``before`` and ``after`` it on the same line. Whitespace
    between a name and its value is collapsed to one space, so padding can't push the name out of the context.
    """

    def add_context(values: Column) -> Column:
        prefixes = F.regexp_extract_all(
            text, F.lit(CANDIDATE_PATTERN), _LEAD_GROUP
        ).alias("leads")
        segments = F.when(
            F.size(values) > 0,
            F.struct(prefixes, F.split(text, CANDIDATE_PATTERN).alias("between")),
        )
        return let(
            segments,
            lambda parts: _attach_context(values, parts["leads"], parts["between"]),
        )

    return let(
        F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), _VALUE_GROUP), add_context
    )
