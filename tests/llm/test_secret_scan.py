"""Tests for secret scanning. All credentials are fake and grant no access."""

import hashlib
import random
import re

import pytest

from tests.llm.support import create_documents_df, table
from tests.support import collect_multiset
from tierworks.llm.queries import secrets_by_document
from tierworks.llm.secret_scan import find_secrets

BASE_RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


def brute_force_secret_scan(text):
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, min_length)) in enumerate(BASE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    return [f"{kind}:{start}:{end}" for start, _, kind, end in spans]


def made_up_token(seed):
    return "zz_9" + "".join(
        random.Random(seed).choices("GHJKLMNPQRSTghjkmnpqrst23456789", k=30)
    )


def test_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(6)
    parts = [
        "token",
        "API_KEY",
        "paſswd",
        "=",
        " : ",
        '"',
        "abc",
        "0123456789ab",
        "AKIA",
        "ABCDEFGH",
        "😀",
        " ",
        "\n",
    ]
    texts = ["".join(rng.choices(parts, k=80)) for _ in range(300)]
    texts += [
        None,
        "",
        "token=token: abcdefg",
        "é " * 400_000 + "secret=" + "0f" * 9000,
        "passwd=abcdef " * 5000,
    ]
    create_documents_df(spark, [*texts, (0, texts[0]), (None, texts[1])]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = secrets_by_document(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    for row in rows:
        expected = brute_force_secret_scan(texts[row.doc_id])
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span.startswith(tuple(BASE_RULES))
        ] == expected
        assert [row[f"n_{kind}"] for kind in BASE_RULES] == [
            ",".join(expected).count(kind) for kind in BASE_RULES
        ]


def test_assignment_span_starts_at_key_name(spark):
    docs = create_documents_df(
        spark, [f"😀 Api_Key = '{made_up_token(0)}' token=short", "secret:" + "0f" * 12]
    )
    assert collect_multiset(
        find_secrets(docs), "doc_id", "kind", "start", "value_start", "end"
    ) == {
        (0, "assign", 2, 13, 47): 1,
        (1, "assign", 0, 7, 31): 1,
        (1, "hex", 7, 7, 31): 1,
    }


@pytest.mark.usefixtures("only_native_steps")
def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    example_token, live_token, opaque_token, opaque_example_token, shared_token = map(
        made_up_token, range(5)
    )
    files = [
        (owner, "docs", f"token={example_token} {opaque_example_token}")
        for owner in ("ann", "bob", None)
    ]
    files += [("ann", f"service-{i}", f"token={live_token}") for i in range(12)]
    files += [
        (
            "cy",
            None,
            f"use {opaque_token} or db://me:q7GH2kmn9P@host, not password=changeme12345",
        )
    ]
    files += [(owner, "fork", f"secret: {shared_token}") for owner in ("ann", "bob")]
    rows = [(doc_id, *file) for doc_id, file in enumerate(files)]
    docs = table(spark, "doc_id int, user string, repo string, text string", rows)
    assert collect_multiset(
        find_secrets(docs, repository="repo", owner="user"),
        "kind",
        "verdict",
        "owners",
        "repositories",
    ) == {
        ("assign", "example", 3, 3): 3,
        ("assign", "live", 1, 12): 12,
        ("opaque", "live", 1, 1): 1,
        ("url", "live", 1, 1): 1,
        ("assign", "placeholder", 1, 1): 1,
        ("assign", "shared", 2, 2): 2,
    }


def test_empty_input(spark):
    assert find_secrets(create_documents_df(spark, [])).count() == 0
