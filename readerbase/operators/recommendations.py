"""Page recommendations for newsletter recipients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from readerbase.operators.frames import aggregate, project
from readerbase.operators.joins import lookup_join
from readerbase.operators.ranking import rank_within
from readerbase.sources.scratch import ScratchSpace, materialize


def newsletter_picks(
    events: DataFrame, store: DataFrame, accounts: DataFrame, k: int = 5
) -> DataFrame:
    """Recommend to each newsletter recipient the top ``k`` unread pages for their persona.

    Pages are ranked once per persona. Recommendations are the first gaps in the ranks a recipient
    has read, so the cost scales with pages read rather than a recipient-by-page cross join.
    """
    readers = store.filter("persona_label IS NOT NULL").join(
        accounts, "user_id", "left_semi"
    )
    readers = project(
        readers, "user_id", "persona_label", receives="newsletter_count > 0"
    )
    page_views = project(events, "user_id", page="substring_index(page_path, '?', 1)")
    user_pages = page_views.filter("user_id IS NOT NULL AND page <> ''").distinct()
    with ScratchSpace() as scratch:
        labelled = lookup_join(
            scratch.keep(user_pages), readers, "user_id", spread_by="page"
        )
        labelled = labelled.filter("persona_label IS NOT NULL")
        item_key = "struct(persona_label, page)"
        reads = scratch.keep(project(labelled, "user_id", "receives", item=item_key))
        counts = aggregate(
            reads, "item.persona_label", "item.page", persona_readers="count(*)"
        )
        ranking = rank_within(
            counts, "persona_label", [desc("persona_readers"), "page"]
        )
        ranking = materialize(
            project(ranking, "*", item=item_key, place="struct(persona_label, rank)")
        )
        item_ranks = ranking.select("item", "place")
        read_ranks = lookup_join(
            reads.filter("receives"), item_ranks, "item", spread_by="user_id"
        )
        read_ranks = materialize(read_ranks.select("user_id", "place.*"))

    def select_top_unread(ranks: DataFrame) -> DataFrame:
        unread = ranks.join(
            read_ranks.drop("persona_label"), ["user_id", "rank"], "left_anti"
        )
        row_number = "row_number() OVER (PARTITION BY user_id ORDER BY rank)"
        return project(unread, "*", turn=row_number).filter(f"turn <= {k}")

    sentinels = project(
        readers.filter("receives"), "user_id", "persona_label", rank="0L"
    )
    user_cols = ("user_id", "persona_label")
    gaps = select_top_unread(
        project(read_ranks.unionByName(sentinels), *user_cols, rank="rank + 1")
    )
    candidates = project(
        gaps, *user_cols, rank=f"explode(sequence(rank, rank + {k} - turn))"
    ).distinct()
    selected = project(
        select_top_unread(candidates),
        "user_id",
        "turn",
        place="struct(persona_label, rank)",
    )
    pages = ranking.select("place", "persona_label", "page", "persona_readers")
    matched = lookup_join(selected, pages, "place", spread_by="user_id").filter(
        "page IS NOT NULL"
    )
    return matched.selectExpr(
        "user_id", "turn AS rank", "persona_label", "page", "persona_readers"
    )
