"""Tests for language identification. All pages and URLs are synthetic."""

import math
import random
import re

import pytest

from readerbase.llm import queries
from readerbase.llm.language import fit_text_model, identify_languages
from tests.llm.corpus import read_rows, add_conflicting_columns
from tests.support import collect_by_key, values

SENTENCES = {
    "en": "the weather was fine and they walked through the woods with their children",
    "de": "das Wetter war schön und sie gingen mit ihren Kindern durch den Wald",
    "fr": "il faisait beau et ils se promenaient dans la forêt avec leurs enfants",
}


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id string, url string, html string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [*SENTENCES.items(), ("EN", None), (None, "unlabelled")]
    return fit_text_model(spark.createDataFrame(rows, "lang string, text string"))


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(
    spark, model, at_scale
):
    english, german, french = SENTENCES.values()
    crawl = [("crawl", "http://a.big.com/", english)] * 40 + [
        ("crawl", "http://x.de/", german)
    ] * 9
    crawl += [
        ("crawl", "http://fr.big.com/", french),
        ("crawl", "http://a.petit.com/", french),
    ] * 9
    cases = {
        "text": ("http://a.big.com/", f"<html lang=en><p>{german * 3000}", "de"),
        "prose only": (
            None,
            f"<script>{english * 9}</script><!-- {english} -->{french}",
            "fr",
        ),
        "declaration": ("http://new.org/", "<HTML xml:lang='de-AT'>123", "de"),
        "header": (None, '<meta http-equiv="Content-Language" content="fr">', "fr"),
        "host": ("http://me@FR.big.com:8080/x", "", "fr"),
        "domain": ("http://b.petit.com/", "<html lang=zz>", "fr"),
        "suffix": ("http://neu.de", None, "de"),
        "nothing": (None, None, "en"),
    }
    rows = crawl + [(name, url, html) for name, (url, html, _) in cases.items()]
    result = identify_languages(
        add_conflicting_columns(pages(spark, rows), "vote", "lang"), model
    )
    assert result.count() == len(rows)
    predictions = collect_by_key(result.filter("page_id <> 'crawl'"), "page_id")
    assert {name: row.lang for name, row in predictions.items()} == {
        n: c[2] for n, c in cases.items()
    }
    assert predictions["text"][-2:] == ("de", "en") and predictions["domain"][-2:] == (
        None,
        "zz",
    )
    # 40 of the 69 votes are English, and the uniform prior adds a total pseudo-count of five.
    assert predictions["nothing"].confidence == pytest.approx((40 + 5 / 3) / (69 + 5))


def test_downweights_language_declared_by_every_page(spark, model):
    bodies = {"en": SENTENCES["en"], "de": SENTENCES["de"]}
    rows = [
        ("crawl", f"http://x.{code}", f"<html lang=en>{body}")
        for code, body in bodies.items()
    ]
    empty_page = ("mute", "http://y.de", "<html lang=en>")
    result = identify_languages(pages(spark, [*rows * 20, empty_page]), model)
    assert values(result.filter("page_id = 'mute'"), "lang") == ["de"]


def test_handles_empty_inputs_and_ties(spark, model):
    assert identify_languages(pages(spark, []), model).collect() == []
    null_page = pages(spark, [(None, None, None)])
    assert values(identify_languages(null_page, model), "lang") == ["de"]
    empty_model = fit_text_model(spark.createDataFrame([], "lang string, text string"))
    assert values(identify_languages(null_page, empty_model), "lang") == ["und"]


def test_text_only_and_combined_predictions_match_url_language(spark, data_dir):
    rows = read_rows(data_dir, "pages")
    ground_truth = {
        row["page_id"]: re.search(r"/([a-z]{2})/", row["url"])[1] for row in rows
    }
    result = queries.page_languages(spark, data_dir).collect()
    text_only_correct = sum(
        row.text_lang == ground_truth[row.page_id] for row in result
    )
    assert (
        0.95 * len(ground_truth)
        < text_only_correct
        <= sum(row.lang == ground_truth[row.page_id] for row in result)
    )


def trigram_features(text):
    padded = re.sub(rb"[^a-z\x80-\xff]", b" ", f" {text} ".encode().lower())
    trigrams = re.findall(rb"(?=(.[^ ].))", padded)
    return [int.from_bytes(trigram) * 0x9E3779B1 % 2**32 >> 17 for trigram in trigrams]


def compute_text_odds(text):
    features, odds = trigram_features(text), {}
    for lang, sentence in sorted(SENTENCES.items()):
        train_features = trigram_features(sentence)
        log_likelihood = sum(
            math.log(0.9 * train_features.count(f) / len(train_features) + 0.1 / 2**15)
            for f in features
        )
        odds[lang] = math.exp(log_likelihood / (3 + len(features) / 200))
    return odds


def reference_posterior(page, other_pages):
    """Compute a page's language posterior. Pages are (host labels, declared, text odds, vote)."""
    host_labels, declared, odds, _ = page
    voting_pages = [other for other in other_pages if other[3]]
    scores = {}
    for lang in odds:
        prior = 1 / 3
        for depth in range(len(host_labels) + 1):
            votes = [
                vote
                for other_labels, *_, vote in voting_pages
                if other_labels[:depth] == host_labels[:depth]
            ]
            prior = (votes.count(lang) + 5 * prior) / (len(votes) + 5)
        declarations = [
            other_declared
            for _, other_declared, _, vote in voting_pages
            if vote == lang and other_declared in odds
        ]
        declared_likelihood = (
            declarations.count(declared) + 5 * (0.9 if declared == lang else 0.05)
        ) / (len(declarations) + 5)
        scores[lang] = (
            odds[lang] * prior * (declared_likelihood if declared in odds else 1)
        )
    return {lang: score / sum(scores.values()) for lang, score in scores.items()}


def test_random_crawl_matches_reference_posterior(spark, model):
    rng, crawl, rows = random.Random(5), [], []
    for index in range(90):
        host_labels = (
            [rng.choice(pool) for pool in (("org", "net"), "ab", "xy")]
            if index % 9
            else []
        )
        declared = rng.choice([*SENTENCES, "xx", ""])
        text = " ".join(
            rng.sample(rng.choice([*SENTENCES.values()]).split(), rng.randrange(3))
        )
        odds = compute_text_odds(text)
        vote = next(
            (lang for lang in odds if odds[lang] >= 0.9 * sum(odds.values())), None
        )
        crawl.append((host_labels, declared, odds, vote))
        url = f"http://{'.'.join(reversed(host_labels))}/" if host_labels else None
        rows.append((str(index), url, f'<html lang="{declared}">{text}'))
    predictions = collect_by_key(
        identify_languages(pages(spark, rows), model), "page_id"
    )
    for index, page in enumerate(crawl):
        posterior = reference_posterior(page, crawl[:index] + crawl[index + 1 :])
        row = predictions[str(index)]
        max_posterior = pytest.approx(max(posterior.values()), rel=1e-4)
        assert (row.text_lang, row.confidence, posterior[row.lang]) == (
            page[3],
            max_posterior,
            max_posterior,
        )
