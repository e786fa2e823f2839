"""Detect and redact credentials by tracking assignments to sensitive names.

Each text is lexed into assignments and constants are propagated between variables. A literal is
scored by the most sensitive name it reaches and by how closely the full value resembles a secret.
This detects passwords that contain arbitrary characters, are split across strings, or are stored
in a constant with a non-sensitive name. Three fixed patterns match credentials that need no
context.
"""

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.llm.assignments import Assignment, lex_assignments
from playlake.llm.batches import apply_text_udf

MIN_SCORE = 0.5
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "literal", "constant")

# Maps each kind to (regex that captures the secret, minimum secret length).
_PATTERNS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
# Confidence that a snake_case name matching the pattern holds a credential.
_SENSITIVE_NAME_WEIGHTS = {
    r"pass_?(word|wd|phrase)|secret(?!ar)|credential|(^|_)(pwd|pass|pw)($|_)": 1.0,
    r"token(?!i[sz])|(api|access|private|signing|encryption|master|auth|ssh|app)_?key": 0.9,
    r"(^|_)(auth|authorization|bearer|salt|dsn)($|_)": 0.7,
    r"(^|_)key$": 0.55,
}
# Name suffixes that indicate credential metadata rather than the credential itself.
_METADATA_SUFFIX = re.compile(
    r"_(url|uri|endpoint|name|file|path|dir|id|length|size|count|type|field|header|label|prompt"
    r"|message|pattern|regex|env|hint|policy|expiry)$"
)
# Placeholder values that are not real credentials.
_PLACEHOLDER = re.compile(
    r"(?is)(.)\1*+|<.*>|\[.*\]|\{.*\}|(your|example|dummy|sample)[ _-].*|change_?me|redacted"
    r"|placeholder|password|secret|undefined|required|optional"
)
_CHARACTER_CLASSES = tuple(
    map(re.compile, ("[a-z]", "[A-Z]", "[0-9]", r"[^A-Za-z0-9\s]"))
)
_WORD_BREAK = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|-")
_MIN_SECRET_LENGTH = 6
_LONG_SECRET_LENGTH = 24
_MAX_VALUE_LENGTH = 1024

_SECRETS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "name": pa.string(),
            "score": pa.float64(),
            "value_start": pa.int64(),
        }
    )
)


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    name: str | None
    score: float
    value_start: int


def find_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add or replace the `secrets` column, an array of findings sorted by start and kind.

    Each finding has a `kind`, `start` and `end` offsets in code points, and a `score`. Findings
    in `PATTERN_KINDS` score 1 and span the full match, with the credential at `value_start`.
    A `literal` is assigned directly to the sensitive `name`; a `constant` reaches it through other
    variables. Findings of different kinds may overlap. Each row's full text is scanned
    independently. Null and empty texts have no findings, and empty input produces empty output.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_secrets_in_text(text, min_score) for text in texts.to_pylist()],
            _SECRETS_TYPE,
        )

    return docs.withColumn(
        "secrets", apply_text_udf(partial(map, scan_batch), _SECRETS_TYPE)
    )


def redact_secrets(
    docs: DataFrame, mask: str = "[SECRET]", min_score: float = MIN_SCORE
) -> DataFrame:
    """Replace each secret value in `text` with `mask`, merging overlapping spans.

    Variable names and null texts are preserved.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted_texts = (
            _redact_text(text, find_secrets_in_text(text, min_score), mask)
            for text in texts.to_pylist()
        )
        return pa.array(redacted_texts, pa.string())

    redacted_col = apply_text_udf(partial(map, redact_batch), pa.string())
    return docs.withColumn("text", F.coalesce(redacted_col, "text"))


def find_secrets_in_text(text: str, min_score: float = MIN_SCORE) -> list[Secret]:
    literal_findings = (
        secret for secret in _score_literals(text) if secret.score >= min_score
    )
    findings = [*_find_pattern_matches(text), *literal_findings]
    return sorted(findings, key=lambda secret: (secret.start, KINDS.index(secret.kind)))


def _redact_text(text: str, secrets: list[Secret], mask: str) -> str | None:
    """Return the redacted text, or None if unchanged to avoid serializing it back to the JVM."""
    segments, cursor = [], 0
    for start, end in sorted((secret.value_start, secret.end) for secret in secrets):
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return mask.join([*segments, text[cursor:]]) if secrets else None


def _find_pattern_matches(text: str) -> Iterator[Secret]:
    for kind, (pattern, min_length) in _PATTERNS.items():
        for match in re.finditer(pattern, text):
            if len(match[1]) >= min_length:
                yield Secret(kind, *match.span(), None, 1.0, match.start(1))


def _score_literals(text: str) -> Iterator[Secret]:
    """Score literals by propagating values forward through assignments and scores backward."""
    assignments = lex_assignments(text)
    values: list[str] = []
    for assignment in assignments:
        values.append(_resolve_value(assignment, text, values))
    scored_targets = [
        (_score_name(assignment.name) * _score_value(value), assignment)
        for assignment, value in zip(assignments, values)
    ]
    for index in reversed(range(len(assignments))):
        assignment, (score, target) = assignments[index], scored_targets[index]
        for source in assignment.sources:
            if score > scored_targets[source][0]:
                scored_targets[source] = scored_targets[index]
        kind = "literal" if target is assignment else "constant"
        for start, end in assignment.literals:
            yield Secret(kind, start, end, target.name, score, start)


def _resolve_value(assignment: Assignment, text: str, values: list[str]) -> str:
    """Concatenate an assignment's source values and literals.

    Oversized values are reduced to their distinct non-space characters to stop exponential growth.
    """
    inherited = "".join(values[source] for source in assignment.sources)
    value = inherited + "".join(text[start:end] for start, end in assignment.literals)
    return (
        value
        if len(value) <= _MAX_VALUE_LENGTH
        else "".join(sorted(set(value) - {" "}))
    )


def _score_name(name: str) -> float:
    normalized_name = _WORD_BREAK.sub("_", name).lower()
    if _METADATA_SUFFIX.search(normalized_name):
        return 0.0
    weights = (
        weight
        for pattern, weight in _SENSITIVE_NAME_WEIGHTS.items()
        if re.search(pattern, normalized_name)
    )
    return max(weights, default=0.0)


def _score_value(value: str) -> float:
    """Score a value by length and character diversity, penalizing spaces as a sign of prose."""
    if len(value) < _MIN_SECRET_LENGTH or _PLACEHOLDER.fullmatch(value):
        return 0.0
    n_classes = sum(bool(char_class.search(value)) for char_class in _CHARACTER_CLASSES)
    score = (
        0.35
        + 0.125 * min(n_classes, 3)
        + 0.275 * min(len(value) / _LONG_SECRET_LENGTH, 1)
    )
    return score * 0.7 if " " in value else score
