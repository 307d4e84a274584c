"""All credentials here are made up for the tests."""

from __future__ import annotations

import random
import re

from tallyhouse.llm.secret_scan import scan_secrets
from tests.llm.corpus import BLANK_TEXTS, documents

PATTERNS = [
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def plain_spans(text):
    matches = [
        (kind, m, m[group], min_len)
        for kind, pattern, group, min_len in PATTERNS
        for m in re.finditer(pattern, text or "")
    ]
    return sorted(
        [
            (kind, *m.span())
            for kind, m, value, min_len in matches
            if len(value) >= min_len
        ],
        key=lambda span: span[1],
    )


def run_secret_scan(spark, rows):
    """Scan rows for secrets, using the third and fourth fields as the repository and owner."""
    return scan_secrets(
        documents(spark, rows), "lang", "source", example_repositories=5
    ).collect()


def test_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"=: \"'\n🙂é",
        "ToKeN",
        "api_key",
        "secret=",
        "abc",
        "AKIA",
        "Q7Z2K9W4",
        "0123456789ab",
    ]
    texts = BLANK_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(2000)
    ]
    texts.append("é token=q1w2e3r4 " * 20_000 + "f" * 500_000)
    actual = {
        row.doc_id: [finding[:3] for finding in row.findings]
        for row in run_secret_scan(spark, enumerate(texts))
    }
    assert actual == dict(enumerate(map(plain_spans, texts)))
    assert {kind for spans in actual.values() for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_ownership_distinguishes_examples_from_live_credentials(spark):
    example_secret = "Zk8q2Lm4Xv"
    forked_secret = "Pw7n3Rt5Yb"
    live_secret = "Hs6d1Fg9Jc"
    rows = [
        (i, f"token={example_secret}", "docs", owner)
        for i, owner in enumerate(["a", "b", None])
    ]
    rows += [
        (10 + i, f"secret: {forked_secret}", f"fork{i}", "ab"[i % 2]) for i in range(5)
    ]
    rows += [
        (
            20 + i,
            f"passwd = '{live_secret}' or token={live_secret}",
            f"app{i // 2}",
            "a",
        )
        for i in range(60)
    ]
    rows += [(90, "password=changeme1", "app", "a")]
    actual = {
        row.doc_id: {finding[4:] for finding in row.findings}
        for row in run_secret_scan(spark, rows)
    }
    assert actual[0] == actual[2] == {(3, 3, "example")}
    assert actual[10] == {(5, 2, "example")}
    assert actual[20] == actual[79] == {(30, 1, "live")}
    assert actual[90] == {(1, 1, "placeholder")}


def test_low_confidence_matches_are_reported_only_if_live(spark):
    rows = [(i, "Bearer q8Wm2Zx5Lk9Pn3Vb7Rt4Yc", "docs", f"owner{i}") for i in range(3)]
    rows += [(3, "db://admin:t5Kq9Zr2Wx@host and db://user:password@host", "app", "a")]
    actual = {
        row.doc_id: [finding[:3] for finding in row.findings]
        for row in run_secret_scan(spark, rows)
    }
    assert actual == {0: [], 1: [], 2: [], 3: [("url", 5, 21)]}


def test_private_keys_and_jwts_are_matched_in_full(spark):
    key_body = "q8Wm2Zx5Lk9Pn3Vb7Rt4Yc+Hs6d1Fg9Jc/\n" * 3
    key = f"-----BEGIN RSA PRIVATE KEY-----\n{key_body}-----END RSA PRIVATE KEY-----"
    expected = [
        ("pem", key),
        ("pem", key.replace("\n", r"\n")),
        ("jwt", "eyJhbGci.eyJzdWIi.Zk8q2Lm4Xv_Pw7n3Rt5Yb"),
    ]
    texts = [f"é '{secret}', said" for _, secret in expected] + [
        key.replace("PRIVATE", "PUBLIC"),
        "eyJ-" * 200_000,
    ]
    actual = [
        (row.doc_id, finding)
        for row in run_secret_scan(spark, enumerate(texts))
        for finding in row.findings
    ]
    assert [
        (finding.kind, texts[doc_id][finding.start : finding.end])
        for doc_id, finding in sorted(actual)
    ] == expected


def test_reports_findings_per_row_for_duplicates_and_null_ids(spark):
    rows = [
        (1, "token=abcdef"),
        (1, "token=abcdef"),
        (1, " token=abcdef"),
        (None, "  token=abcdef"),
        (None, None),
    ]
    actual = [
        (row.doc_id or 0, [finding.start for finding in row.findings])
        for row in run_secret_scan(spark, rows)
    ]
    assert sorted(actual) == [(0, []), (0, [2]), (1, [0]), (1, [0]), (1, [1])]


def test_handles_empty_input(spark):
    assert run_secret_scan(spark, []) == []
