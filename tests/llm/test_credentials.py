"""Tests for secret scanning, checked against Python's `re` module. All credentials are fake."""

import random
import re
import string
from collections import defaultdict

from readerbase.llm import pii, queries
from readerbase.llm.credentials import find_secrets, summarize_secret_ownership
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    read_rows,
    sha256,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key, values

BASELINE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def make_fake_secret(seed, length=36):
    alphabet = string.ascii_letters + string.digits
    return "7" + "".join(random.Random(seed).choices(alphabet, k=length - 1))


def files(spark, rows):
    schema = "doc_id bigint, owner string, repository string, text string"
    return spark.createDataFrame(rows, schema).repartition(3)


def find_baseline_spans(text):
    matches = [
        (match.start(), priority, kind, match.end(), match[group])
        for priority, (kind, (pattern, group, min_length)) in enumerate(
            BASELINE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end, value) for start, _, kind, end, value in sorted(matches)]


def test_query_matches_reference_on_sample_data(spark, data_dir):
    expected = []
    for row in read_rows(data_dir, "documents"):
        spans = find_baseline_spans(row["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end, _ in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in BASELINE_PATTERNS]
        expected.append(
            (row["doc_id"], *counts, sha256(serialized_spans), serialized_spans)
        )
    result = queries.secrets_by_ownership(spark, data_dir)
    assert_same_rows([row[:6] for row in result.collect()], expected)
    assert any(values(result, "n_live"))


def test_spans_and_counts_match_reference_on_edge_case_rows(spark, at_scale):
    rng = random.Random(3)
    parts = [
        "token",
        "API_Key",
        "ſecret",
        "toKen",
        "=",
        ": ",
        "'",
        " ",
        "😀",
        "é\n",
        "AKIA",
    ]
    parts += [
        "token=",
        "short",
        "0a1b2c3d",
        "0a1b2c3d" * 4,
        "ZZZZ9999ZZZZ",
        "token=secret: ",
    ]
    texts = [*EDGE_CASE_TEXTS, *("".join(rng.choices(parts, k=30)) for _ in range(150))]
    texts.append(f"{prose(1, 9)} passwd = 0a1b2c3d " * 5_000)
    repo_keys = [
        (owner, repo) for owner in ("ann", "bob", "cy", None) for repo in ("x", None)
    ]
    rows = [(n, *rng.choice(repo_keys), text) for n, text in enumerate(texts)]
    rows += [rows[20], (20, "dee", "x", texts[20]), (20, "dee", "x", texts[21])]
    rows += [(None, None, None, texts[22])] * 2

    repos_by_secret = defaultdict(set)
    for _, *repo_key, text in rows:
        for *_, value in find_baseline_spans(text):
            repos_by_secret[value].add(tuple(repo_key))
    expected = []
    for doc_id, *_, text in rows:
        spans = [
            (
                *span_fields,
                True,
                sha256(value),
                len(repos_by_secret[value]),
                len({owner for owner, _ in repos_by_secret[value]}),
            )
            for *span_fields, value in find_baseline_spans(text)
        ]
        expected.append((doc_id, "mine", spans))
    result = find_secrets(
        add_conflicting_columns(files(spark, rows), "spans", "id", "digest", "shape")
    )
    actual = [
        (row.doc_id, row.digest, [span[:7] for span in row.spans])
        for row in result.collect()
    ]
    assert_same_rows(actual, expected)


def test_ownership_separates_examples_from_live_credentials(spark):
    example, leaked, forked = (f"ghp_{make_fake_secret(seed)}" for seed in range(3))
    rows = [
        (n, f"owner{n}", "docs", f"Try {example} or token={make_fake_secret(9)}")
        for n in range(5)
    ]
    rows += [(10 + n, "acme", f"service{n}", f"auth({leaked})") for n in range(8)]
    rows += [(20, "ann", "app", forked), (21, "bob", "app", forked)]
    rows += [(30, "cy", "app", f"ghp_{'x' * 36} password: your_password_1")]
    docs = files(spark, rows)
    assert {
        digest: row[1:]
        for digest, row in collect_by_key(
            summarize_secret_ownership(docs), "digest"
        ).items()
    } == {
        sha256(example): (5, 5, "example"),
        sha256(make_fake_secret(9)): (5, 5, "example"),
        sha256(leaked): (8, 1, "live"),
        sha256(forked): (2, 2, "shared"),
        sha256(f"ghp_{'x' * 36}"): (1, 1, "placeholder"),
        sha256("your_password_1"): (1, 1, "placeholder"),
    }
    redacted = dict(values(pii.redact(find_secrets(docs)), "doc_id", "text"))
    assert [redacted[doc_id] for doc_id in (0, 10, 20, 30)] == [
        f"Try {example} or [ASSIGN]",
        "auth([SERVICE_TOKEN])",
        "[SERVICE_TOKEN]",
        f"ghp_{'x' * 36} [ASSIGN]",
    ]


def test_detects_extended_patterns_and_matches_rewrapped_private_key(spark):
    def make_pem(*lines):
        return "\n".join(
            ["-----BEGIN EC PRIVATE KEY-----", *lines, "-----END EC PRIVATE KEY-----"]
        )

    texts = {
        "web_token": f"eyJ{make_fake_secret(1)}.{make_fake_secret(2)}.{make_fake_secret(3)}",
        "url_password": f"://admin:{make_fake_secret(4, 12)}@",
        "bearer": f"Bearer {make_fake_secret(5)}",
        "private_key": make_pem(make_fake_secret(6), make_fake_secret(7)),
    }
    rows = [
        (n, "ann", "app", f"é db {text} end") for n, text in enumerate(texts.values())
    ]
    rows += [(9, "ann", "copy", make_pem(make_fake_secret(6) + make_fake_secret(7)))]
    result = collect_by_key(find_secrets(files(spark, rows)), "doc_id")
    for doc_id, (kind, text) in enumerate(texts.items()):
        assert [span[:4] for span in result[doc_id].spans] == [
            (kind, 5, 5 + len(text), False)
        ]
    assert result[9].spans[0].n_repositories == 2


def test_handles_empty_input_and_uses_no_python_udfs(spark, tmp_path):
    files(spark, []).write.parquet(str(tmp_path / "files"))
    docs = spark.read.parquet(str(tmp_path / "files"))
    for result in (find_secrets(docs), summarize_secret_ownership(docs)):
        assert result.collect() == []
        assert not re.search(
            "Python|Arrow|Pandas|RDD", result._jdf.queryExecution().toString()
        )
