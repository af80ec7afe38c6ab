"""URL classification against a large rule set, using an inverted index to select candidate rules.

A rule's literal tokens are those that every matching URL must contain as whole tokens. Each rule is
indexed by its least frequent token in the crawl. A URL's tokens are looked up in the index, and only
the regular expressions of the resulting candidate rules are evaluated.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from readerbase.llm.texts import add_computed_columns
from readerbase.operators.frames import aggregate, assign, from_records, project

ALLOW, BLOCK = "allow", "block"
# Rules are serialised to every task, so larger rule sets are rejected.
MAX_RULES = 500_000

_URL_PART_TEMPLATE = "coalesce(regexp_extract(url, '://([^/?#]*)([^?#]*)', {}), '')"
HOST_EXPR = f"translate({_URL_PART_TEMPLATE.format(1)}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
PATH_EXPR = _URL_PART_TEMPLATE.format(2)

_TOKEN_PATTERN = re.compile("[A-Za-z0-9]+")
_CATCH_ALL_TOKEN = ""


@dataclass(frozen=True)
class SiteRule:
    """Matches URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def tokens(self) -> set[str]:
        return _literal_tokens(f".{self.host}{self.path or '/'}*")

    @property
    def regex(self) -> str:
        """Regex matched against the concatenated host and path."""
        return (
            rf"(?:[^/]*\.)?{re.escape(self.host.lower())}(?![^/]){re.escape(self.path)}"
        )


@dataclass(frozen=True)
class PatternRule:
    """Matches a case-insensitive pattern anywhere in a URL.

    ``*`` matches any text, and ``^`` matches the end of the URL or any character other than an
    ASCII letter or digit. A leading ``||`` anchors to the start of a host label, and a leading or
    trailing ``|`` anchors to the start or end of the URL.
    """

    verdict: str
    name: str

    @property
    def tokens(self) -> set[str]:
        return _literal_tokens(f"*{self.name}*")

    @property
    def regex(self) -> str:
        """Regex matched against the full URL. Atomic groups prevent backtracking between parts."""
        start_anchor, body, end_anchor = re.fullmatch(
            r"(\|{0,2})(.*?)(\|?)", self.name, re.DOTALL
        ).groups()
        parts = [
            re.escape(part).replace(r"\^", r"(?:[^a-z0-9]|\Z)")
            for part in body.split("*")
        ]
        parts[-1] += r"\Z" if end_anchor else ""
        prefix = {"": ".*?", "|": "", "||": r"(?>.*?://)(?:[^/?#]*?\.)??"}[start_anchor]
        return f"(?ais)(?>{prefix}{parts[0]})" + "".join(
            f"(?>.*?{part})" for part in parts[1:]
        )


Rule = SiteRule | PatternRule

DEFAULT_RULES = (
    SiteRule(ALLOW, "com"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
    # Block gambling, pornography, pharmacy spam, link farms, ad servers and pages without prose.
    *(
        PatternRule(BLOCK, pattern)
        for pattern in (
            *("^casino^", "^poker^", "^free^bets^", "^sportsbook^"),
            *("||adult^", "^porn^", "^xxx^"),
            *("^cheap^pills^", "^viagra^"),
            *("||spam^", "^link^farm^"),
            *("||ads^", "||adserver^", "||tracker^", "/banner/*/click^"),
            *("/wp-login.php^", "/cart/*/checkout^", "^sessionid=", ".exe|", ".zip|"),
        )
    ),
    PatternRule(ALLOW, "||adult^education^"),
)


def classify_urls(pages: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Add ``host``, ``path``, the best matching site ``rule`` and ``pattern``, and the ``verdict``.

    Site rules take precedence over pattern rules, and URLs that match neither are allowed. Within
    each rule type the longest match wins, and allow beats block on ties. A null ``url``, or one
    without ``://``, has an empty host and path. ``n_rules_run`` counts the regexes evaluated.
    """
    if len(rules) > MAX_RULES or any(
        rule.verdict not in (ALLOW, BLOCK) for rule in rules
    ):
        raise ValueError(
            f"expected at most {MAX_RULES} rules, each to {ALLOW} or {BLOCK}"
        )
    index = index_rules(rules, count_rule_tokens(pages, rules))
    ddl = "rule string, verdict string, pattern string, n_rules_run bigint"
    parsed_df = assign(pages, host=HOST_EXPR, path=PATH_EXPR)
    return add_computed_columns(
        parsed_df, partial(_classify_batch, index, {}), ddl, "url", "host", "path"
    )


def count_rule_tokens(pages: DataFrame, rules: Sequence[Rule]) -> dict[str, int]:
    """Count the URLs that contain each of the rules' literal tokens."""
    records = [
        {"token": token} for token in {token for rule in rules for token in rule.tokens}
    ]
    rule_tokens_df = broadcast(
        from_records(pages.sparkSession, records, "token string")
    )
    tokens_expr = f"explode(array_distinct(regexp_extract_all(lower(url), '{_TOKEN_PATTERN.pattern}', 0)))"
    matched_df = project(pages, token=tokens_expr).join(
        rule_tokens_df, "token", "left_semi"
    )
    return dict(aggregate(matched_df, "token", urls="count(*)").collect())


def index_rules(
    rules: Sequence[Rule], token_counts: Mapping[str, int]
) -> dict[str, list[Rule]]:
    """Index each rule by its rarest token. Rules without literal tokens are run on every URL."""
    index = defaultdict(list)

    def frequency_key(token: str) -> tuple[int, int, str]:
        return token_counts.get(token, 0), len(index.get(token, ())), token

    for rule in dict.fromkeys(rules):
        index[min(rule.tokens, key=frequency_key, default=_CATCH_ALL_TOKEN)].append(
            rule
        )
    return dict(index)


def _literal_tokens(pattern: str) -> set[str]:
    """Return the pattern's lowercased tokens that are not adjacent to a wildcard."""
    return {
        token.lower()
        for token in re.findall(r"[A-Za-z0-9*]+", pattern)
        if "*" not in token
    }


def _classify_batch(
    index: Mapping[str, list[Rule]],
    compiled: dict[Rule, re.Pattern],
    *columns: pa.Array,
) -> dict[str, list]:
    results = defaultdict(list)
    for url, host, path in zip(
        *(column.fill_null("").to_pylist() for column in columns)
    ):
        tokens = {_CATCH_ALL_TOKEN, *map(str.lower, _TOKEN_PATTERN.findall(url))}
        candidates = [rule for token in tokens for rule in index.get(token, ())]
        site_matches, pattern_matches = [], []
        for rule in candidates:
            if rule not in compiled:
                compiled[rule] = re.compile(rule.regex)
            is_site_rule = isinstance(rule, SiteRule)
            if compiled[rule].match(host + path if is_site_rule else url):
                (site_matches if is_site_rule else pattern_matches).append(rule)
        site, pattern = (
            max(rules, key=_rule_priority, default=None)
            for rules in (site_matches, pattern_matches)
        )
        results["rule"].append(site and site.name)
        results["pattern"].append(pattern and pattern.name)
        results["verdict"].append(
            (site or pattern).verdict if site or pattern else ALLOW
        )
        results["n_rules_run"].append(len(candidates))
    return results


def _rule_priority(rule: Rule) -> tuple[int, bool, str]:
    return len(rule.name), rule.verdict == ALLOW, rule.name
