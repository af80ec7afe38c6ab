"""Secret detection that uses ownership counts to separate public examples from live credentials.

An example key from documentation appears in the repositories of many unrelated owners, whereas a
leaked key appears only in its owner's. Each candidate is therefore hashed, and distinct
repositories and owners are counted per hash across the corpus. The counts use partial aggregation,
so even an example copied by a third of the corpus causes no task skew.

Implemented entirely in Spark SQL. Only digests and positions are shuffled or written, never the
secrets themselves.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from readerbase.functions import first_match, literal
from readerbase.llm.documents import DOC_KEY, join_on_doc_key
from readerbase.operators.frames import aggregate, project
from readerbase.operators.joins import lookup_join
from readerbase.sources.scratch import ScratchSpace, materialize


class SecretPattern(NamedTuple):
    """A regex whose capture ``group`` is a candidate secret of at least ``shortest`` characters.

    Matches of a ``base`` pattern are always reported; others only if classified as live or shared.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1
    base: bool = False


class PublicExampleThresholds(NamedTuple):
    """Minimum numbers of ``owners`` and ``repositories`` for a value to be a public example."""

    owners: int = 3
    repositories: int = 5


# Assignments to sensitive variable names, access key IDs and long hex strings, followed by the
# published formats of service tokens, JWTs, PEM keys, passwords in URLs and bearer headers.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=8,
        base=True,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}", base=True),
    SecretPattern("hex", r"[0-9a-f]{32,}", base=True),
    SecretPattern(
        "service_token",
        r"(?<![\w-])(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|npm_|AIza)[\w-]{20,}",
    ),
    SecretPattern("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    SecretPattern(
        "private_key",
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY)-----([A-Za-z0-9+/=\s]++)-----END \1-----",
        group=2,
        shortest=32,
    ),
    SecretPattern(
        "url_password", r"://[\w.%+-]++:([!-~&&[^/:@]]++)@", group=1, shortest=8
    ),
    SecretPattern("bearer", r"Bearer ([\w.~+/=-]{20,})", group=1),
)
# A value is a likely secret if it mixes letters and digits, has at least this many bits of entropy
# per character, and does not match the placeholder regex.
MIN_ENTROPY = 2.75
PLACEHOLDER_REGEX = (
    r"(?i)example|sample|dummy|changeme|your[_-]|xxxxx|12345678|[<{$]\w+[>}]"
)

_POSITION_COLUMNS = (*DOC_KEY, "shape", "ordinal", "gap", "width")


def find_secrets(
    docs: DataFrame,
    owner: str = "owner",
    repository: str = "repository",
    thresholds: PublicExampleThresholds = PublicExampleThresholds(),
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
) -> DataFrame:
    """Add a ``spans`` column of the secrets in ``text``, sorted by start and then pattern order.

    Each span holds the ``kind``, the full match's ``start`` and ``end`` in code points,
    ``is_base``, and the value's ``digest``, ``n_repositories``, ``n_owners`` and ``standing`` (see
    ``summarize_secret_ownership``). Matches of one kind are leftmost and non-overlapping; matches
    of different kinds may overlap. Null or empty text has no spans, and duplicate rows get the same
    spans. Use ``pii.redact`` to mask them.
    """
    with ScratchSpace() as scratch:
        matches = scratch.keep(_extract_matches(docs, owner, repository, patterns))
        statuses = scratch.keep(_classify_candidates(matches, thresholds))
        classified = lookup_join(
            _compute_match_offsets(matches), statuses, "digest", spread_by="id, start"
        )
        labeled = project(
            classified,
            "*",
            kind=_case_by_pattern(literal(pattern.kind) for pattern in patterns),
            is_base=_case_by_pattern(literal(pattern.base) for pattern in patterns),
        )
        span = "struct(kind, start, end, is_base, digest, n_repositories, n_owners, standing)"
        sorted_spans = (
            f"sort_array(collect_list(struct(start, shape, {span} AS span))).span"
        )
        reported = labeled.filter("is_base OR standing IN ('live', 'shared')")
        doc_spans = materialize(aggregate(reported, *DOC_KEY, spans=sorted_spans))
    return project(
        join_on_doc_key(docs, doc_spans),
        "* EXCEPT (spans)",
        spans="coalesce(spans, array())",
    )


def summarize_secret_ownership(
    docs: DataFrame,
    owner: str = "owner",
    repository: str = "repository",
    thresholds: PublicExampleThresholds = PublicExampleThresholds(),
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
) -> DataFrame:
    """Return ownership counts and a classification for each candidate's SHA-256 ``digest``.

    ``owner`` and ``repository`` are column names or SQL expressions. Together they identify a
    repository, and null is treated as an ordinary value. ``standing`` is 'example' if the counts
    meet ``thresholds``, otherwise 'placeholder' if the value is not a likely secret, otherwise
    'live' for a single owner or 'shared' for several.
    """
    return _classify_candidates(
        _extract_matches(docs, owner, repository, patterns), thresholds
    )


def _extract_matches(
    docs: DataFrame, owner: str, repository: str, patterns: Sequence[SecretPattern]
) -> DataFrame:
    """Return each match with its ``width`` and the ``gap`` since the same pattern's previous match.

    Only texts that contain a match are split. Values below the minimum length get a null
    ``digest``.
    """
    owner_exprs = {"owner": f"string({owner})", "repository": f"string({repository})"}
    texts = project(docs, "text", **DOC_KEY, **owner_exprs)
    key_columns = (*DOC_KEY, *owner_exprs, "shape")
    regexes = [literal(pattern.pattern) for pattern in patterns]
    extract_exprs = ", ".join(
        f"regexp_extract_all(text, {regex}, 0)" for regex in regexes
    )
    extracted = project(
        texts, "*", f"posexplode(array({extract_exprs})) AS (shape, hits)"
    )
    split_expr = _case_by_pattern(f"split(text, {regex})" for regex in regexes)
    with_gaps = project(
        extracted.filter("size(hits) > 0"), *key_columns, "hits", gaps=split_expr
    )
    pairs = project(
        with_gaps, *key_columns, "posexplode(arrays_zip(hits, gaps)) AS (ordinal, pair)"
    )

    group_exprs = (
        f"regexp_extract(pair.hits, {regex}, {p.group})"
        for regex, p in zip(regexes, patterns)
    )
    with_values = project(
        pairs.filter("pair.hits IS NOT NULL"),
        *key_columns,
        "ordinal",
        gap="length(pair.gaps)",
        width="length(pair.hits)",
        value=rf"regexp_replace({_case_by_pattern(group_exprs)}, r'\s+', '')",
    )
    min_length = _case_by_pattern(literal(pattern.shortest) for pattern in patterns)
    digest = f"if(length(value) >= {min_length}, sha2(value, 256), NULL)"
    return project(
        with_values,
        *_POSITION_COLUMNS,
        *owner_exprs,
        digest=digest,
        looks_live=_is_likely_secret_sql("value"),
    )


def _is_likely_secret_sql(value: str) -> str:
    frequency = (
        f"1 - octet_length(replace({value}, c)) / greatest(octet_length({value}), 1)"
    )
    frequencies = f"transform(array_distinct(split({value}, '')), c -> {frequency})"
    entropy = f"aggregate({frequencies}, 0D, (bits, p) -> bits - p * log2(p))"
    has_digit_and_letter = f"{value} RLIKE '[0-9]' AND {value} RLIKE '[A-Za-z]'"
    is_placeholder = f"{value} RLIKE {literal(PLACEHOLDER_REGEX)}"
    return f"{has_digit_and_letter} AND NOT {is_placeholder} AND {entropy} >= {MIN_ENTROPY}"


def _classify_candidates(
    matches: DataFrame, thresholds: PublicExampleThresholds
) -> DataFrame:
    group_keys = ("digest", "looks_live")
    occurrences = (
        matches.filter("digest IS NOT NULL")
        .select(*group_keys, "owner", "repository")
        .distinct()
    )
    per_owner = aggregate(occurrences, *group_keys, "owner", repositories="count(*)")
    counts = aggregate(
        per_owner, *group_keys, n_repositories="sum(repositories)", n_owners="count(*)"
    )
    rules = [
        (
            f"n_owners >= {thresholds.owners:d} AND n_repositories >= {thresholds.repositories:d}",
            "example",
        ),
        ("NOT looks_live", "placeholder"),
        ("n_owners = 1", "live"),
    ]
    output_columns = ("digest", "n_repositories", "n_owners")
    return project(counts, *output_columns, standing=first_match(rules, "shared"))


def _compute_match_offsets(matches: DataFrame) -> DataFrame:
    """Compute each candidate's ``start`` and ``end`` from a running sum per text and pattern."""
    window_spec = f"PARTITION BY {', '.join(DOC_KEY)}, shape ORDER BY ordinal"
    deduplicated = matches.select(*_POSITION_COLUMNS, "digest").distinct()
    with_end = project(deduplicated, "*", end=f"sum(gap + width) OVER ({window_spec})")
    candidates = with_end.filter("digest IS NOT NULL")
    return project(candidates, *DOC_KEY, "shape", "digest", "end", start="end - width")


def _case_by_pattern(expressions: Iterable[str]) -> str:
    cases = " ".join(
        f"WHEN {index} THEN {expr}" for index, expr in enumerate(expressions)
    )
    return f"CASE shape {cases} END"
