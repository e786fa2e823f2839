"""Test secret detection and redaction. All credentials in this file are fake."""

import random
import re

import pytest
from pyspark.sql import functions as F

from playlake.llm.secrets import (
    PATTERN_KINDS,
    find_secrets,
    redact_secrets,
    find_secrets_in_text,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)


def extract_secret_texts(text):
    findings = (
        secret
        for secret in find_secrets_in_text(text)
        if secret.kind not in PATTERN_KINDS
    )
    return [text[secret.start : secret.end] for secret in findings]


@pytest.mark.parametrize(
    "text, expected",
    [
        ('db_password = "n0t re@l!"', ["n0t re@l!"]),
        ("self.clientSecret: str = r'n0t\\'re@l'", ["n0t\\'re@l"]),
        ('private static final String API_KEY = "n0t-re@l";', ["n0t-re@l"]),
        ("signingKey := `n0t-re@l`", ["n0t-re@l"]),
        ('{"user": "alice1", "auth": {"pwd": "n0t-re@l"}}', ["n0t-re@l"]),
        ("$config['passphrase'] => 'n0t-re@l',", ["n0t-re@l"]),
        ("db:\n  host: db1.test\n  pass: n0t-re@l  # rotate\n", ["n0t-re@l"]),
        ("export SMTP_PASSWORD=n0t$re@l\r\nPORT=123456", ["n0t$re@l"]),
        ("<user>alice1</user><password>n0t re@l 12345</password>", ["n0t re@l 12345"]),
        ('#define WIFI_PASS "n0t-re@l"', ["n0t-re@l"]),
        ('connect(host="db1.test", password="n0t-re@l")', ["n0t-re@l"]),
        ('secret = os.getenv("APP_SECRET", "n0t-re@l")', ["n0t-re@l"]),
        ('const token = process.env.TOKEN || "n0t-re@l"', ["n0t-re@l"]),
        ('PRIVATE_KEY = """n0t\nre@l"""', ["n0t\nre@l"]),
        ('password = (\n    "n0t"\n    "re@l"\n)', ["n0t", "re@l"]),
        ('a = "n0t"\nb = a + "re@l"\nc = "other1"\npassword = b', ["n0t", "re@l"]),
        ('pwd = "n0t"; pwd += "re@l"', ["n0t", "re@l"]),
        ("FIRST=n0t-re@l\nDB_PASSWORD=${FIRST}", ["n0t-re@l"]),
        ('x = "n0t-re@l"\nauthorization = f"{x}!"', ["n0t-re@l", "!"]),
        (
            'x = "0ld-value"\nx = "n0t-re@l"\npassword = x\nx = "n3w-value"',
            ["n0t-re@l"],
        ),
    ],
)
def test_detects_literals_that_flow_into_sensitive_identifiers(text, expected):
    assert extract_secret_texts(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        'greeting = "H3llo, w@rld"',
        'if password == "n0t-re@l":',
        "password = read_password(prompt)",
        "password = args.password",
        'password = "<your password>"; secret = "********"; token = "${TOKEN}"; pwd = ""',
        'token_url = "https://login.test/v2"; password_file = "/etc/app/pw1"',
        'tokenizer = "byte-bpe-50k"; compass = "N0rth-East"',
        "The secret: nobody knows what it was.",
    ],
)
def test_ignores_non_secret_literals(text):
    assert extract_secret_texts(text) == []


def test_propagated_constant_is_reported_under_sensitive_identifier():
    (secret,) = find_secrets_in_text('x = "n0t-re@l"\ndbPass = x')
    assert secret[:4] == ("constant", 5, 13, "dbPass")


def test_adversarial_inputs_are_scanned_in_linear_time():
    assert extract_secret_texts(
        'a = "n0t-re@l"\n' + "a = a + a\n" * 20_000 + "password = a"
    ) == ["n0t-re@l"]
    for fragment in ("a=", 'a="', "a=`", "<a>", "a-", "a.", "a:", "a=(", "a=b+", " "):
        assert extract_secret_texts("x=" + fragment * 30_000) == []


def test_fixed_patterns_match_reference_regexes(spark):
    assignment_pattern = "(password|passwd|secret|token|api_?key)"
    assignment_pattern += r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        (f"(?ai){assignment_pattern}", 2, 8),
        ("AKIA[A-Z0-9]+", 0, 16),
        ("[0-9a-f]+", 0, 32),
    ]
    fragments = [
        "Token",
        "api_key",
        "ſecret",
        "AKIA",
        "0123456789ab",
        "0123456789",
        *"==: \"'\n😀",
    ]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=120)) for _ in range(300)),
    ]
    docs_df = documents(spark, texts).withColumn("secrets", F.lit("old"))

    seen_kinds = set()
    for text, secrets in zip(
        texts, collect_by_doc_id(find_secrets(docs_df), "secrets"), strict=True
    ):
        expected = sorted(
            (match.start(), rule_index, match.end())
            for rule_index, (pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        pattern_findings = [
            secret for secret in secrets if secret.kind in PATTERN_KINDS
        ]
        assert [
            (s.start, PATTERN_KINDS.index(s.kind), s.end) for s in pattern_findings
        ] == expected
        seen_kinds.update(secret.kind for secret in pattern_findings)
    assert seen_kinds == set(PATTERN_KINDS)


def test_redaction_masks_each_secret_once_and_preserves_other_text(spark):
    long_text = generate_text(0, 200_000)
    texts = [
        f'😀 {long_text} token = "{"5e" * 20}" end',
        *["pwd='n0t-re@l'"] * 2,
        *EDGE_CASE_TEXTS,
    ]
    redacted_df = redact_secrets(documents(spark, texts))
    masked_texts = [
        f'😀 {long_text} token = "[SECRET]" end',
        "pwd='[SECRET]'",
        "pwd='[SECRET]'",
    ]
    assert collect_by_doc_id(redacted_df, "text") == [*masked_texts, *EDGE_CASE_TEXTS]
    assert not any(collect_by_doc_id(find_secrets(redacted_df), "secrets"))
