"""Licence detection by sentence matching.

Each text is split into sentences, which are normalised and mapped to the identifiers of known licence sentences. The
sequence of identifiers is then matched against ordered rules (see ``licence_rules``). The approach follows German,
Manabe and Inoue, "A Sentence-Matching Method for Automatic License Identification of Source Code Files" (2010).
A passing mention of a licence does not match, and variants that add or omit a clause are distinguished.
"""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.llm.documents import map_text_batches, sanitize_text
from tillhouse.llm.licence_rules import (
    CATEGORIES,
    CONTINUATION,
    LICENCE_CUE_PATTERN,
    FALLBACK_RULES,
    LEGAL_TERMS_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
)

FINDINGS_TYPE = pa.struct(
    {
        "licences": pa.list_(pa.string()),
        "category": pa.string(),
        "evidence": pa.list_(pa.string()),
    }
)

# Identifiers for unrecognised sentences with and without legal terms, respectively.
UNKNOWN, OTHER = "Unknown", "Other"

# Licence texts are hard-wrapped, so a line break ends a sentence only at a blank line or around a "License:" line.
_SENTENCE_END = re.compile(r"(?<!\bv)[.!?;](?=\s|$)|\n[^\w\n]*+\n", re.IGNORECASE)
_TAG_LINE = re.compile(
    r"^[^\w\n]*+(?:spdx-license-identifier|licen[cs]e):.*+",
    re.IGNORECASE | re.MULTILINE,
)
_TOKEN = re.compile(r"[^\W_]++(?:(?<=\d)\.\d++)*+(?:(?<=\d)\+)?")
_CUE = re.compile(LICENCE_CUE_PATTERN)
_LEGAL = re.compile(LEGAL_TERMS_PATTERN)
_CONTINUATION = re.compile(CONTINUATION)
_SENTENCE_REGEXES = [
    (name, re.compile(pattern)) for name, pattern in SENTENCE_PATTERNS.items()
]


def _compile_rules(
    rules: Sequence[tuple[str, str, str]],
) -> list[tuple[str, str, re.Pattern]]:
    gap = f"(?: (?:{UNKNOWN}|{OTHER})){{0,2}} "
    version = r"(?P<v>-\d\.\d)?"
    return [
        (
            licence,
            category,
            re.compile(
                rf"(?<!\S){sequence.replace(' ', gap).replace('{v}', version)}(?!\S)"
            ),
        )
        for licence, category, sequence in rules
    ]


_RULES = _compile_rules(RULES)
_FALLBACK_RULES = _compile_rules(FALLBACK_RULES)


def with_licences(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Scan each full text and add ``licences`` (sorted and deduplicated), ``category`` and ``evidence`` columns.

    ``category`` is that of the most restrictive licence found, even if the licences are alternatives. It is
    ``unknown`` if there are legal sentences but no rule matches, and ``none`` if there are none, as in null or empty
    text. ``evidence`` lists the identifiers of the legal sentences in order. No shuffle is required.
    """
    findings = map_text_batches(
        _detect_licences,
        sanitize_text(text_column),
        from_arrow_type(FINDINGS_TYPE).simpleString(),
    )
    return docs.withColumns(
        {field.name: findings[field.name] for field in FINDINGS_TYPE}
    )


def _detect_licences(texts: pa.Array) -> pa.Array:
    findings = [([], "none", [])] * len(texts)
    for index in np.flatnonzero(
        pc.match_substring_regex(texts, LICENCE_CUE_PATTERN, ignore_case=True)
    ):
        findings[index] = _scan(texts[index].as_py())
    return pa.array(findings, FINDINGS_TYPE)


def _scan(text: str) -> tuple[list[str], str, list[str]]:
    identifiers = [
        identifier
        for sentence in _split_sentences(text)
        for identifier in _classify_sentence(sentence)
    ]
    evidence = [identifier for identifier in identifiers if identifier != OTHER]
    if not evidence:
        return [], "none", []
    licences = _apply_rules(_RULES, " ".join(identifiers)) or _apply_rules(
        _FALLBACK_RULES, " ".join(identifiers)
    )
    return (
        sorted(licences),
        max(licences.values(), key=CATEGORIES.index, default="unknown"),
        evidence,
    )


def _split_sentences(text: str) -> Iterator[str]:
    """Yield normalised sentences with comment markers, bullets and clause numbers removed."""
    for sentence in _SENTENCE_END.split(_TAG_LINE.sub("\n\\g<0>\n\n", text)):
        words = _TOKEN.findall(
            sentence.lower().replace("licenc", "licens").replace("©", " copyright ")
        )
        if not all(word.isdigit() for word in words):
            yield " ".join(words)


def _classify_sentence(sentence: str) -> list[str]:
    """Return the identifiers for a sentence. Several patterns can match if punctuation is missing."""
    if not _CUE.search(sentence):
        return [OTHER]
    matches = [
        (match, name)
        for name, pattern in _SENTENCE_REGEXES
        for match in pattern.finditer(sentence)
    ]
    identifiers, prev_end = [], 0
    for match, name in sorted(matches, key=lambda pair: pair[0].start()):
        follows_grant = (
            identifiers
            and match.start() == prev_end + 1
            and re.search("Grant|OrLater", identifiers[-1])
        )
        if match.start() < prev_end or (
            name.endswith("Grant")
            and _CONTINUATION.match(match[0])
            and not follows_grant
        ):
            continue
        version = match.groupdict().get("version")
        identifiers.append(f"{name}-{float(version)}" if version else name)
        prev_end = match.end()
    return identifiers or [UNKNOWN if _LEGAL.search(sentence) else OTHER]


def _apply_rules(
    rules: list[tuple[str, str, re.Pattern]], sequence: str
) -> dict[str, str]:
    """Map each matched licence to its category. Sentences matched by one rule are excluded from later rules."""
    licences = {}
    for licence, category, pattern in rules:
        for match in pattern.finditer(sequence):
            licences[licence.format(v=match.groupdict().get("v") or "")] = category
        sequence = pattern.sub("Used", sequence)
    return licences
