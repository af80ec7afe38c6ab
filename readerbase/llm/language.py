"""Language identification for web pages by Bayesian fusion of four signals.

    P(language | page)  ∝  P(text | language) · P(declared | language) · P(language | host)

The text model is naive Bayes over hashed byte trigrams. Each confident text-only prediction counts
as a vote, and aggregating the votes gives the other two factors: the distribution of declared
languages for each language, and a per-host prior that is hierarchically smoothed towards the
domain, the TLD and the whole crawl. A page's own vote is excluded (leave-one-out).
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from readerbase.functions.literals import literals
from readerbase.llm.arrays import list_array, lengths_to_segment_ids
from readerbase.llm.exchange import Batches, settle
from readerbase.llm.texts import TextBuffer, add_computed_columns, slice_batches
from readerbase.llm.urls import HOST_EXPR
from readerbase.operators.frames import aggregate, assign, project
from readerbase.operators.joins import lookup_join

FEATURE_BITS = 15
# Together with the feature count, this bounds the size of the model collected and sent to tasks.
MAX_LANGUAGES = 256
MIN_VOTE_CONFIDENCE = 0.9
# Pseudo-count: each level's prior has the weight of this many votes at the level below.
PRIOR_STRENGTH = 5
# Prior probability that a declared language is correct, updated by the counts from the crawl.
DECLARED_ACCURACY = 0.9
# Trigrams are correlated (by overlap and topic), so cap the effective trigram count per text.
MAX_EVIDENCE = 200

_NORMALIZATION_TABLE = bytes(
    c if c >= 0x80 or chr(c).isalpha() else ord(" ") for c in range(256)
).lower()
_BOILERPLATE_REGEX = "(?is)" + "|".join(
    [
        *(
            rf"<{tag}\b.*?(?:</{tag}>|$)"
            for tag in ("script", "style", "nav", "footer")
        ),
        r"<!--.*?(?:-->|$)",
        r"<[a-z/!?][^>]*(?:>|$)",
        r"&#?\w+;",
    ]
)
_LANG_DECLARATION_REGEXES = (
    r"""(?i)<html\b[^>]*?[\s:]lang\s*=\s*["']?(?P<code>[a-z]+)""",
    r"""(?i)<meta\b[^>]*?content-language[^>]*?content\s*=\s*["']?(?P<code>[a-z]+)""",
)
_HOST_LEVELS = {
    "suffix": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
}


class TextModel(NamedTuple):
    """The log-probability of every trigram feature in each language."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def log_likelihoods(self, column: pa.Array) -> np.ndarray:
        """Return one row per text, relative to its top language; all zeros if it has no letters."""
        features, text_indices = _extract_trigrams(column)
        sums = [
            np.bincount(text_indices, row.take(features), len(column))
            for row in self.weights
        ]
        discount = 3 + np.bincount(text_indices, minlength=len(column)) / MAX_EVIDENCE
        scores = np.array(sums) / discount
        return (scores - scores.max(axis=0)).T


def fit_text_model(labelled_df: DataFrame) -> TextModel:
    """Fit a trigram model on ``text`` where ``lang`` is set. With no labels, it predicts ``und``."""
    training_df = project(
        labelled_df.filter("lang IS NOT NULL"), "text", lang="lower(lang)"
    )
    language_rows = (
        training_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    languages = tuple(sorted(row.lang for row in language_rows)) or ("und",)
    partial_counts_df = training_df.mapInArrow(
        partial(_count_trigrams, languages), "cell bigint, count bigint"
    )
    totals = aggregate(partial_counts_df, "cell", count="sum(count)").toArrow()
    counts = np.zeros((len(languages), 1 << FEATURE_BITS))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    # Smooth with a uniform distribution so unseen trigrams get the same penalty in every language.
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return TextModel(
        languages, np.log(0.9 * frequencies + 0.1 / counts.shape[1]).astype(np.float32)
    )


def identify_languages(pages_df: DataFrame, model: TextModel) -> DataFrame:
    """Predict a language for each row of ``pages_df`` (page_id, url, html), dropping other columns.

    ``lang`` is the most probable of the model's languages, with ties broken by language code, and
    ``confidence`` is its posterior. ``text_lang`` is null if the text-only prediction is not
    confident, and ``declared_lang`` is null if the markup declares no language. Missing signals are
    ignored, so an all-null page gets the most common language in the crawl.
    """
    num_languages = len(model.languages)
    host_expr = rf"regexp_replace({HOST_EXPR}, r'^.*@|\.?:\d*$|\.$', '')"
    with_host_df = project(pages_df, "page_id", "html", host=host_expr)
    ddl = "likelihoods array<double>, vote int, declared int, declared_lang string"
    scored_df = settle(
        add_computed_columns(
            with_host_df, partial(_score_pages, model), ddl, "html"
        ).drop("html")
    )
    confident_df = scored_df.filter("vote IS NOT NULL")

    # The last row counts pages that declare none of the model's languages.
    confusion_matrix = np.zeros((num_languages + 1, num_languages), np.int64)
    for declared, vote, count in aggregate(
        confident_df, "declared", "vote", count="count(*)"
    ).collect():
        confusion_matrix[num_languages if declared is None else declared, vote] = count
    rows_sql = ", ".join(f"array({literals(row)})" for row in confusion_matrix.tolist())
    evidence_df = assign(
        lookup_join(
            scored_df,
            _aggregate_host_votes(scored_df, num_languages),
            "host",
            spread_by="page_id",
        ),
        crawl_votes=f"array({literals(confusion_matrix.sum(axis=0).tolist())})",
        declaring_votes=f"array({literals(confusion_matrix[:num_languages].sum(axis=0).tolist())})",
        declared_votes=f"get(array({rows_sql}), declared)",
    )
    odds_sql = f"exp(likelihood) * {_declaration_likelihood_sql(num_languages)} * {_host_prior_sql(num_languages)}"
    languages_sql = f"array({literals(model.languages)})"
    return project(
        assign(
            evidence_df, odds=f"transform(likelihoods, (likelihood, i) -> {odds_sql})"
        ),
        "page_id",
        "host",
        lang=f"{languages_sql}[CAST(array_position(odds, array_max(odds)) AS int) - 1]",
        confidence="array_max(odds) / aggregate(odds, 0D, (total, part) -> total + part)",
        text_lang=f"get({languages_sql}, vote)",
        declared_lang="declared_lang",
    )


def _aggregate_host_votes(scored_df: DataFrame, num_languages: int) -> DataFrame:
    """Return each host's per-language vote counts at the host, domain and suffix levels."""
    counts_sql = ", ".join(f"count_if(vote = {i})" for i in range(num_languages))
    host_counts_df = aggregate(
        scored_df.filter("host <> ''"), "host", host_votes=f"array({counts_sql})"
    )
    hosts_df = settle(assign(host_counts_df, **_HOST_LEVELS))
    sums_sql = ", ".join(f"sum(host_votes[{i}])" for i in range(num_languages))
    votes_df = hosts_df
    for level in _HOST_LEVELS:
        totals_df = aggregate(
            hosts_df, level, **{f"{level}_votes": f"array({sums_sql})"}
        )
        votes_df = lookup_join(votes_df, totals_df, level, spread_by="host")
    return settle(votes_df.drop(*_HOST_LEVELS))


def _host_prior_sql(num_languages: int) -> str:
    """Build the SQL for P(language i | host). Pages without a host use the crawl-level prior."""
    prior = f"1D / {num_languages}"
    for level in ("crawl", *_HOST_LEVELS, "host"):
        language_votes = f"coalesce(get({level}_votes, i) - int(vote <=> i), 0)"
        total_votes = f"aggregate({level}_votes, 0L, (total, part) -> total + part)"
        other_votes = f"coalesce({total_votes} - int(vote IS NOT NULL), 0)"
        prior = f"({language_votes} + {PRIOR_STRENGTH} * {prior}) / ({other_votes} + {PRIOR_STRENGTH})"
    return prior


def _declaration_likelihood_sql(num_languages: int) -> str:
    """Build the SQL for P(declared language | language i), given that a known one is declared."""
    error_prob = (1 - DECLARED_ACCURACY) / max(num_languages - 1, 1)
    pseudo_count = (
        f"{PRIOR_STRENGTH} * if(declared = i, {DECLARED_ACCURACY}D, {error_prob}D)"
    )
    matching_votes = "get(declared_votes, i) - int(vote <=> i)"
    total_votes = "get(declaring_votes, i) - int(vote <=> i)"
    return f"if(declared IS NULL, 1D, ({matching_votes} + {pseudo_count}) / ({total_votes} + {PRIOR_STRENGTH}))"


def _extract_trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed feature and text index of every trigram centred on a letter."""
    texts = TextBuffer.of(pc.binary_replace_slice(column.fill_null(""), 0, 0, " "))
    codes = np.frombuffer(
        texts.data.translate(_NORMALIZATION_TABLE) + b" ", np.uint8
    ).astype(np.uint32)
    centres = np.flatnonzero(codes != ord(" "))
    trigrams = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]).take(centres - 1)
    features = trigrams * np.uint32(0x9E3779B1) >> 32 - FEATURE_BITS
    return features.astype(np.int64), lengths_to_segment_ids(
        np.diff(np.searchsorted(centres, texts.offsets))
    )


def _count_trigrams(languages: tuple[str, ...], batches: Batches) -> Batches:
    counts = np.zeros(len(languages) << FEATURE_BITS, np.int64)
    for batch in slice_batches(batches, 256 << 10):
        features, text_indices = _extract_trigrams(batch["text"])
        labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        np.add.at(counts, (labels << FEATURE_BITS).take(text_indices) + features, 1)
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts[cells]})


def _score_pages(model: TextModel, html: pa.Array) -> dict[str, pa.Array]:
    scores = model.log_likelihoods(
        pc.replace_substring_regex(html, _BOILERPLATE_REGEX, " ")
    )
    is_low_confidence = np.exp(scores).sum(axis=1) * MIN_VOTE_CONFIDENCE > 1
    lang_codes = (
        pc.struct_field(pc.extract_regex(html, pattern), "code")
        for pattern in _LANG_DECLARATION_REGEXES
    )
    declared = pc.ascii_lower(pc.coalesce(*lang_codes))
    return {
        "likelihoods": list_array(
            np.arange(len(html) + 1) * scores.shape[1], scores.ravel()
        ),
        "vote": pa.array(scores.argmax(axis=1), mask=is_low_confidence),
        "declared": pc.index_in(declared, pa.array(model.languages)),
        "declared_lang": declared,
    }
