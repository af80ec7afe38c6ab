"""Tests for PII patterns, the tagger and redaction. All addresses, numbers and keys are fake."""

import random
import re
from itertools import product

import numpy as np
import pytest

from readerbase.llm import pii, queries
from readerbase.llm.pii_examples import generate_synthetic_examples
from readerbase.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from readerbase.llm.tagger import WINDOW_WIDTH, Tagger
from tests.llm import pii_sentences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_rows,
    sha256,
    add_conflicting_columns,
)
from tests.support import collect_by_key, values

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"
BASELINE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def find_baseline_spans(text):
    for kind, pattern in BASELINE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [*map(int, re.findall("[0-9]", match[0]))]
            luhn_digits = "".join(
                str(d * (1 + i % 2)) for i, d in enumerate(reversed(digits))
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    kind == "card"
                    and 16 <= len(digits) <= 19
                    and sum(map(int, luhn_digits)) % 10 == 0
                )
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


@pytest.fixture(scope="module")
def tagger(spark, data_dir):
    return pii.fit_tagger_without_labels(
        queries.read_table(spark, data_dir, "documents")
    )


def detect_spans(spark, tagger, texts):
    rows = collect_by_key(pii.find_pii(documents(spark, texts), tagger), "doc_id")
    return [[span[:3] for span in rows[doc_id].spans] for doc_id in range(len(texts))]


def test_linear_time_patterns_match_baseline():
    rng = random.Random(1)
    parts = [*"@@..-+ _(é", "a", "b.c", "1", "0255", "256", "1.2.3", "+49 30"]
    parts.append("4111 1111 1111 1111")
    kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        assert (spans := find_pattern_spans(text)) == [*find_baseline_spans(text)], text
        kinds.update(span.kind for span in spans)
    assert kinds == set(PATTERN_KINDS)


def test_patterns_avoid_quadratic_time_on_long_inputs():
    text = f"{'a' * 200_000} {'7' * 200_000} {'0' * 9000}1.2.3.4"
    assert [span.kind for span in find_pattern_spans(text)] == ["ip"]


def test_synthetic_examples_exclude_unlabelled_secrets():
    excerpts = [
        "the old key 9f2c41d07be6a8350c1d94e7 has leaked",
        "we use 192.168.100.200 at home",
    ]
    training_text = " ".join(
        text for text, _ in generate_synthetic_examples(excerpts, 50, seed=1)
    )
    assert "9f2c41d07be6" not in training_text and "192.168.100.200" in training_text


def make_small_tagger(rng):
    return Tagger(
        *(a + rng.normal(0, 0.3, a.shape) for a in Tagger.untrained(3, 4, rng))
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = make_small_tagger(rng)
    symbols = rng.integers(130, size=(7, 2))
    tags = rng.integers(3, size=(7, 2))
    for name, grad in model.gradient(symbols, tags)[1]._asdict().items():
        delta = rng.normal(0, 1e-6, grad.shape)
        perturbed_models = (
            model._replace(**{name: getattr(model, name) + step})
            for step in (delta, -delta)
        )
        loss_plus, loss_minus = (
            perturbed.gradient(symbols, tags)[0] for perturbed in perturbed_models
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (grad * delta).sum(), rel=1e-4
        ), name


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(2)
    model = make_small_tagger(rng)
    scores = rng.normal(0, 2, (5, 3, 30))

    def score_path(path, window):
        return (
            scores[range(5), path, window].sum()
            + model.transitions[path[:-1], path[1:]].sum()
        )

    paths = [*map(list, product(range(3), repeat=5))]
    expected = [
        max(paths, key=lambda path: score_path(path, window)) for window in range(30)
    ]
    assert model.best_paths(scores.copy()).T.tolist() == expected


def test_exact_match_precision_and_recall_on_held_out_examples(spark, tagger):
    texts, spans = zip(
        *generate_synthetic_examples(
            [prose(seed, 40) for seed in range(50)], 400, seed=7
        )
    )
    predicted = {
        (n, *span)
        for n, doc_spans in enumerate(detect_spans(spark, tagger, texts))
        for span in doc_spans
    }
    expected = {(n, *span) for n, doc_spans in enumerate(spans) for span in doc_spans}
    pattern_spans = {
        (n, *span) for n, text in enumerate(texts) for span in find_pattern_spans(text)
    }
    assert (
        len(predicted & expected)
        > 0.95 * max(len(predicted), len(expected))
        > 1.5 * len(pattern_spans)
    )


def test_precision_and_recall_on_handwritten_sentences(spark, tagger):
    texts, spans = zip(*pii_sentences.parse_labelled_sentences())
    predicted = {
        (n, *s[1:])
        for n, doc_spans in enumerate(detect_spans(spark, tagger, texts))
        for s in doc_spans
    }
    expected = {(n, *span) for n, doc_spans in enumerate(spans) for span in doc_spans}
    mismatches = [texts[n][start:end] for n, start, end in predicted ^ expected]
    assert len(predicted & expected) >= max(
        0.8 * len(predicted), 0.75 * len(expected)
    ), mismatches


def test_tagger_learns_new_kinds_from_labels(spark):
    rng = random.Random(3)

    def make_example():
        first_name, last_name, street = (
            prose(rng.random(), 1).title() for _ in range(3)
        )
        entities = {
            "name": f"{first_name} {last_name}",
            "address": f"{rng.randrange(1, 200)} {street} Street",
        }
        filler = prose(rng.random(), 2).lower()
        text = f"{filler} for {entities['name']} who lives in {entities['address']} {filler}"
        return text, [
            (k, text.index(v), text.index(v) + len(v))
            for k, v in sorted(entities.items())
        ]

    rows = [
        *(make_example() for _ in range(200)),
        ("odd", [None, (None, 0, 1), ("name", None, 1)]),
    ]
    model = pii.fit_tagger(
        spark.createDataFrame(rows, LABELLED_SCHEMA), pii.TrainingConfig(steps=120)
    )
    texts, spans = zip(*(make_example() for _ in range(40)))
    assert model.kinds == (*PATTERN_KINDS, "address", "name")
    assert (
        sum(
            predicted == expected
            for predicted, expected in zip(detect_spans(spark, model, texts), spans)
        )
        >= 38
    )


@pytest.mark.parametrize(
    "rows", [[], [("x", [(f"kind {n}", 0, 1) for n in range(300)])]]
)
def test_fit_tagger_rejects_empty_input_and_too_many_kinds(spark, rows):
    with pytest.raises(ValueError, match="no labelled text|at most 255 kinds"):
        pii.fit_tagger(spark.createDataFrame(rows, LABELLED_SCHEMA))


def test_spans_are_not_split_at_window_boundaries(spark, tagger):
    key = "9f2c41d07be6a8350c1d94e7f2a6b8d03c5e7a19"
    filler = prose(1, 60)
    texts = [
        f'{filler[:start]} = "{key}" {filler}' for start in range(WINDOW_WIDTH + 20)
    ]
    expected = [
        [("secret", start + 4, start + 44)] for start in range(WINDOW_WIDTH + 20)
    ]
    assert detect_spans(spark, tagger, texts) == expected


def test_tagger_learns_from_labelled_spans(spark):
    texts = [f"{prose(n, 1):20} {1000 + n}/{4321 * n % 9999:04} end" for n in range(60)]
    rows = [(text, [("national_id", 21, 30)]) for text in texts]
    labelled_df = spark.createDataFrame(
        [*rows, (None, None), ("nothing", None)], LABELLED_SCHEMA
    )
    model = pii.fit_tagger(labelled_df, pii.TrainingConfig(steps=60))
    assert detect_spans(spark, model, ["filed as 7788/1234 today"]) == [
        [("national_id", 9, 18)]
    ]


def test_learned_secrets_require_no_digit_or_minimum_length(spark):
    # Synthetic passwords containing only uppercase letters.
    rng = random.Random(1)
    secrets = ["".join(rng.choices("QWXYZ", k=4 + n % 9)) for n in range(60)]
    rows = [
        (f"{prose(s, 1):20} {s} end", [("secret", 21, 21 + len(s))]) for s in secrets
    ]
    model = pii.fit_tagger(
        spark.createDataFrame(rows, LABELLED_SCHEMA), pii.TrainingConfig(steps=60)
    )
    predicted = detect_spans(
        spark, model, ["kalomi ZXQWYXZQWY end", "kalomi XQZWY end"]
    )
    assert predicted == [[("secret", 7, 17)], [("secret", 7, 12)]]


def test_redact_handles_edge_cases_and_overlapping_kinds(spark, tagger):
    long_text = prose(1, 30_000)
    expected = {
        **{text: text for text in EDGE_CASE_TEXTS},
        "😀 ann@10.0.0.1 or call (030) 555-0147.": "😀 [EMAIL] or call [PHONE].",
        "Version 2.0 came out in 2019.": "Version 2.0 came out in 2019.",
        f"{long_text} 4111 1111 1111 1111": f"{long_text} [CARD]",
    }
    docs = add_conflicting_columns(
        documents(spark, [*enumerate(expected)] * 2), "spans"
    )
    result = values(pii.redact(pii.find_pii(docs, tagger)), "doc_id", "text")
    assert sorted(result, key=lambda row: row[0])[::2] == [
        *enumerate(expected.values())
    ]


def test_empty_input(spark):
    empty_df = documents(spark, [])
    model = pii.fit_tagger_without_labels(empty_df, pii.TrainingConfig(steps=2))
    assert pii.find_pii(empty_df, model).collect() == []


def test_query_includes_pattern_spans_and_does_not_flag_clean_texts(
    spark, data_dir, tagger, monkeypatch
):
    monkeypatch.setattr(pii, "fit_tagger_without_labels", lambda docs: tagger)
    result = collect_by_key(queries.personal_data(spark, data_dir), "doc_id")
    for doc in read_rows(data_dir, "documents"):
        row, text = result[doc["doc_id"]], doc["text"]
        baseline_spans = [
            ":".join(map(str, span)) for span in find_baseline_spans(text)
        ]
        counts = [
            sum(span.startswith(kind) for span in baseline_spans)
            for kind in PATTERN_KINDS
        ]
        assert row[1:6] == (*counts, sha256(",".join(baseline_spans)))
        assert set(baseline_spans) <= set(row.spans.split(","))
        assert re.search("[0-9]{3}|@|token = ", text, re.IGNORECASE) or row.spans == ""
        assert row.spans.count("secret") >= text.count('token = "')
