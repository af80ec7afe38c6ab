"""Tests for learning an insult lexicon from toxicity labels. Texts and insults are synthetic."""

import pytest

from readerbase.llm import quality, queries
from readerbase.llm.lexicon import LexiconConfig, learn_insults
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns
from tests.support import values

ABUSIVE_ONLY_POLICY = quality.Policy("only insults", ("abusive",))


def make_labels_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id bigint, toxic int")


def make_unique_words(prefix, count):
    return " ".join(f"{prefix}w{index}" for index in range(count))


def test_learns_only_words_shared_by_several_unrelated_toxic_documents(spark):
    variants = ["grünk", "Grünk,", "(GRÜNK)", "grünk!\n"]
    unrelated = [
        f"{make_unique_words(n, 9)} {variant} the {'z' * 65}"
        for n, variant in enumerate(variants)
    ]
    below_min_docs = [f"{make_unique_words(n, 9)} blarg blarg" for n in range(4, 7)]
    near_duplicates = [
        f"{make_unique_words('copy', 60)} ending{n // 2}" for n in range(12)
    ]
    toxic_texts = [
        *unrelated,
        *below_min_docs,
        *near_duplicates,
        *EDGE_CASE_TEXTS,
        "ab " * 300_000,
    ]
    texts = [*toxic_texts, f"the {prose(1, 20)}", "grünk without a verdict"]
    docs = documents(spark, [*texts, (4, below_min_docs[0]), (None, "blarg")])
    labels = [
        *enumerate([1] * len(toxic_texts) + [0, None]),
        (0, 0),
        (4, 1),
        (None, 1),
        (999, 1),
    ]

    insults = learn_insults(
        add_conflicting_columns(docs, "toxic", "word"), make_labels_df(spark, labels)
    )
    assert insults == {"grünk", "z" * 65}
    with pytest.raises(ValueError, match="max_words"):
        learn_insults(docs, make_labels_df(spark, labels), LexiconConfig(max_words=1))
    metrics = quality.compute_quality_metrics(
        documents(spark, [" ".join(variants)]), insults
    )
    assert values(metrics, "n_insults") == [4]


def test_learns_nothing_without_labelled_documents(spark, tmp_path):
    docs = documents(spark, ["grünk"])
    toxic_labels = make_labels_df(spark, [(0, 1)])
    assert learn_insults(docs, make_labels_df(spark, [])) == set()
    assert learn_insults(documents(spark, []), toxic_labels) == set()
    assert (
        learn_insults(docs, toxic_labels, LexiconConfig(min_docs=1, max_labels=0))
        == set()
    )
    assert queries.load_insults(spark, str(tmp_path)) == quality.INSULTS


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(spark, data_dir):
    large_data_dir = f"{data_dir}/../sf0.1"
    docs, labels = (
        queries.read_table(spark, large_data_dir, name)
        for name in ("documents", "labels")
    )
    insults = learn_insults(docs, labels.filter("doc_id % 4 <> 1"))
    metrics = quality.compute_quality_metrics(
        docs.join(labels.filter("doc_id % 4 = 1"), "doc_id"), insults
    )
    predictions = quality.apply_policy(metrics, ABUSIVE_ONLY_POLICY).selectExpr(
        "toxic", "int(NOT kept) AS caught"
    )
    drop_rate_by_label = dict(predictions.groupBy("toxic").avg("caught").collect())
    assert drop_rate_by_label[1] > 0.85
    assert drop_rate_by_label[0] < 0.002
