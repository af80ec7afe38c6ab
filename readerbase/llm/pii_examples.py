"""Synthetic training examples for the PII tagger, for corpora without labels.

Corpus excerpts are labelled by the patterns. Synthetic values are inserted between them, including
formats that the patterns miss, along with hard negatives that must stay untagged.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from random import Random

from readerbase.llm.pii_patterns import Span, find_pattern_spans

# In a template, # is a random digit and each {field} is generated by ``_fill_template``.
PII_TEMPLATES = {
    "email": (
        "{word}@{word}.{suffix}",
        "{word}.{word}@{word}.{suffix}",
        "{word}.##@{word}#.{word}.{suffix}",
        "{word} [at] {word} [dot] {suffix}",
        "{word} (at) {word} (dot) {suffix}",
        "{word}[at]{word}.{suffix}",
        "{word}.{word}(at){word}.{suffix}",
        "{word} @ {word}.{suffix}",
    ),
    "ip": (
        "{octet}.{octet}.{octet}.{octet}",
        "2###:{hextet}:{hextet}:{hextet}:{hextet}:{hextet}:{hextet}:{hextet}",
        "200#:{hextet}::{hextet}:{hextet}",
        "fe80::{hextet}:{hextet}:{hextet}:{hextet}",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "0# ## ## ## ##",
        "0## #### ####",
        "0#### ######",
    ),
    "national_id": ("###-##-####",),
    "secret": ("{hex}", "{hex}", "{key}"),
}
NEGATIVE_TEMPLATES = (
    "{octet}",
    "19##",
    "20##",
    "#.#.",
    "version #.",
    "Version #.#",
    "#.#.#",
    "20##-0#-1#",
    "1#/0#/20##",
    "1#:3#",
    "${octet}.##",
    "{octet},###",
    "##%",
    "(19##)",
    "19##-20##",
    "{word} = {word}",
    "{word}-{word}",
    "{word}#",
    "[{word}]",
    "www.{word}.{suffix}",
    "https://{word}.{suffix}/{word}/{word}-##",
    "ISBN 978-#-##-######-#",
    "ISBN 978-#-####-####-#",
    "ISBN #-###-#####-#",
    "{octet} ### ###",
    "{octet},###,###",
    "{octet}.###,##",
    "{octet}.####",
    "1#:2#:3#",
    "pp. ###-###",
    "({word})",
    "{word}({word})",
    "{word}_{word}.{word}",
    "{word} at {word}",
    "{capitals} {capitals}",
    "{capitals} {capitals} {capitals}",
    "{run}",
    "{word}{run}",
    "{run}{word}",
)
# Secrets are oversampled because no pattern detects them. None selects a negative template.
SYNTHETIC_KINDS = (*PII_TEMPLATES, "secret", "secret", None, None, None, None)
CONTEXT_TEMPLATES = 3 * (" {} ",) + (
    " {}. ",
    " {}, ",
    "\n{}\n",
    ' = "{}" ',
    ": {} ",
    " {}!! ",
    " | {} | ",
)
# This many unlabelled digits may be a real key or number, which must not be used as a negative.
UNMATCHED_DIGIT_THRESHOLD = 9
FALLBACK_EXCERPT = (
    "The quick brown fox jumps over the lazy dog, and then it runs back home again."
)


def generate_synthetic_examples(
    excerpts: Sequence[str], count: int, seed: int
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``count`` synthetic texts with their labelled spans."""
    rng = Random(seed)
    usable_excerpts = [*filter(_has_few_unmatched_digits, excerpts), FALLBACK_EXCERPT]
    word_lists = [words for excerpt in usable_excerpts if (words := _words(excerpt))]
    for _ in range(count):
        text, spans, words = "", [], rng.choice(word_lists)
        for _ in range(rng.randint(1, 8)):
            offset = rng.randrange(len(words))
            context = " ".join(words[offset : offset + rng.choice((0, 2, 4, 8, 24))])
            spans += [
                Span(k, len(text) + start, len(text) + end)
                for k, start, end in find_pattern_spans(context)
            ]
            kind = rng.choice(SYNTHETIC_KINDS)
            value = _fill_template(
                rng.choice(PII_TEMPLATES.get(kind, NEGATIVE_TEMPLATES)), rng
            )
            prefix, suffix = rng.choice(CONTEXT_TEMPLATES).split("{}")
            if rng.random() < 0.15:
                suffix = rng.choice(string.punctuation) * rng.randint(1, 3) + suffix
            text += context + prefix
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + suffix
        yield text, spans


def _has_few_unmatched_digits(excerpt: str) -> bool:
    """Return whether the number of digits outside pattern matches is below the threshold."""
    matched_positions = {
        pos
        for _, start, end in find_pattern_spans(excerpt)
        for pos in range(start, end)
    }
    digit_positions = {match.start() for match in re.finditer("[0-9]", excerpt)}
    return len(digit_positions - matched_positions) < UNMATCHED_DIGIT_THRESHOLD


def _words(excerpt: str) -> list[str]:
    """Split an excerpt into words, dropping the first and last because they may be truncated."""
    return excerpt.split(" ")[1:-1]


def _fill_template(template: str, rng: Random) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    generators = {
        "#": lambda: rng.choice(string.digits),
        "{word}": lambda: random_string(string.ascii_lowercase, 2, 9),
        "{capitals}": lambda: random_string(string.ascii_uppercase, 2, 14),
        "{run}": lambda: rng.choice("aeoxA-=") * rng.randint(4, 300),
        "{suffix}": lambda: rng.choice(("com", "org", "net", "de", "fr", "co.uk")),
        "{octet}": lambda: str(rng.randrange(256)),
        "{hextet}": lambda: random_string("0123456789abcdef", 1, 4),
        "{hex}": lambda: random_string("0123456789abcdef", 24, 48),
        "{key}": lambda: random_string(
            string.ascii_letters + 2 * string.digits, 20, 40
        ),
    }
    return re.sub(r"#|\{\w+\}", lambda match: generators[match[0]](), template)
