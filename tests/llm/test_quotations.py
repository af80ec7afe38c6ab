"""Tests for linking replies to their parents by quoted text. All messages are synthetic."""

import random
import textwrap

from readerbase.llm import quotations
from readerbase.llm.quotations import link_replies, split_quotes, build_transcripts
from tests.llm.corpus import prose, add_conflicting_columns
from tests.support import values

QUESTION = (
    "Does anyone know when the ferry leaves? I need to be on the island before noon."
)
ANSWER = "It leaves at nine."
THREAD_COLUMNS = (
    "message_id",
    "conversation_id",
    "parent_id",
    "quote_level",
    "depth",
    "position",
)


def make_messages_df(spark, rows):
    return spark.createDataFrame(
        rows, "message_id string, sent int, role string, text string"
    )


def quote_text(text):
    return textwrap.indent(text, "> ", lambda line: True)


def test_split_quotes_handles_nesting_attributions_and_inline_replies():
    text = "Ann wrote:\n\n> Bob wrote:\n> > One\n>>  TWO\n>\n> three\nYes.\n > four\nShe said:"
    assert split_quotes(text) == (
        "Yes.\nShe said:",
        [(2, "one two"), (1, "three"), (0, "yes."), (1, "four"), (0, "she said:")],
    )


def test_links_thread_with_rewrapped_trimmed_and_unmatched_quotes(spark):
    reply = f"Ann wrote:\n{quote_text(textwrap.fill(QUESTION.upper(), 30))}\n{ANSWER}"
    rows = [
        ("ask", 1, "user", QUESTION),
        ("answer", 2, "assistant", reply),
        ("thanks", 3, "user", f"Thanks!\n\n{quote_text(reply)}"),
        ("trimmed", 4, None, "> I need to be on the island before noon.\nWhy?"),
        ("gap", 5, "user", f">> {ANSWER}\n> A message that was lost.\nAgreed."),
        ("early", 0, "user", f"> {ANSWER}\nNobody has written that yet."),
    ]
    linked_df = link_replies(
        add_conflicting_columns(
            make_messages_df(spark, rows), "node", "depth", "passages"
        )
    )
    assert values(linked_df, *THREAD_COLUMNS) == [
        ("answer", "ask", "ask", 1, 1, 1),
        ("ask", "ask", None, None, 0, 0),
        ("early", "early", None, None, 0, 0),
        ("gap", "ask", "answer", 2, 2, 4),
        ("thanks", "ask", "answer", 1, 2, 3),
        ("trimmed", "ask", "ask", 1, 1, 2),
    ]
    transcripts_df = build_transcripts(
        linked_df.filter("conversation_id = 'ask'"), turns_per_part=2
    )
    assert values(transcripts_df, "chain", "part", "follows_id", "text") == [
        (
            0,
            0,
            None,
            f"<|user|>\n{QUESTION}\n<|end|>\n<|assistant|>\n{ANSWER}\n<|end|>\n",
        ),
        (0, 1, "answer", "<|user|>\nThanks!\n<|end|>\n"),
        (2, 0, "ask", "<|unknown|>\nWhy?\n<|end|>\n"),
        (4, 0, "answer", "<|user|>\nAgreed.\n<|end|>\n"),
    ]


def test_random_forum_matches_pairwise_reference(spark):
    rng, posts = random.Random(6), []
    for post_id in range(120):
        body = rng.choice(
            ["Hello.", "Yes.", "No. Yes.", f"Yes. Point {post_id}.", prose(post_id, 4)]
        )
        parent = rng.choice(posts) if post_id % 6 else None
        posts.append(
            (parent[0], [body, *parent[1]]) if parent else (post_id % 4, [body])
        )
    rows, expected = [], []
    for post_id, (subject, bodies) in enumerate(posts):
        text = "\n".join(f"{'>' * level} {body}" for level, body in enumerate(bodies))
        rows.append((f"{post_id:03}", post_id, "user", text, subject))
        candidate_ids = [
            f"{other_id:03}"
            for other_id, (other_subject, other_bodies) in enumerate(posts)
            if bodies[1:]
            and other_subject == subject
            and bodies[1:] in (other_bodies[:1], other_bodies[:2], other_bodies)
        ]
        expected.append(
            (f"{post_id:03}", min(candidate_ids, default=None), len(candidate_ids) > 1)
        )
    forum_df = spark.createDataFrame(
        rows, ["message_id", "sent", "role", "text", "subject"]
    )
    linked_df = link_replies(forum_df, thread="subject")
    assert values(linked_df, "message_id", "parent_id", "ambiguous") == expected


def test_short_quote_links_to_digest_with_linear_intermediate_row_counts(
    spark, monkeypatch
):
    sentences = [f"Item {n}." for n in range(400)]
    rows = [(f"m{n}", 1, "user", text) for n, text in enumerate(sentences)]
    rows += [
        ("digest", 2, "user", " ".join([*sentences, "Fin."])),
        ("reply", 3, "user", "> Fin.\nOh?"),
    ]
    row_counts = []
    original_settle = quotations.settle

    def settle_spy(df):
        row_counts.append((materialized_df := original_settle(df)).count())
        return materialized_df

    monkeypatch.setattr(quotations, "settle", settle_spy)
    replies_df = link_replies(make_messages_df(spark, rows)).filter("depth > 0")
    assert values(replies_df, "message_id", "parent_id") == [("reply", "digest")]
    assert max(row_counts) <= 2 * 8 * len(sentences)


def test_orders_thread_with_deep_chain_and_high_fan_out(spark):
    bodies = [prose(seed, 12) for seed in range(300)]
    parents = [None, *range(19), *[0] * 280]
    rows = [
        (
            f"m{n}",
            n,
            "user",
            (
                bodies[n]
                if parent is None
                else f"{quote_text(bodies[parent])}\n\n{bodies[n]}"
            ),
        )
        for n, parent in enumerate(parents)
    ]
    turns = link_replies(make_messages_df(spark, rows)).orderBy("position").collect()
    assert [turn.position for turn in turns] == [*range(300)]
    assert [turn.text for turn in turns] == bodies[:2] + bodies[20:] + bodies[2:20]


def test_quote_context_disambiguates_duplicate_turns(spark, at_scale):
    # Synthetic chats, a third of which share the same answer.
    chats = [
        [f"Question {n}?", f"Answer {n}." if n % 3 else "Yes.", f"Thanks {n}!"]
        for n in range(30)
    ]
    chats += [[f"Story {n}?", "Yes.", "Continue", f"The end {n}."] for n in range(3)]
    chats += [[f"{QUESTION}\n\nGuest {n}", f"At {n}."] for n in range(3)]
    rows = [("bare", 9, "user", "> Yes.\nGood.")]
    expected = {("bare", "00/0", "00/1", 3)}
    for n, turns in enumerate(chats):
        text, parent_id = "", None
        for position, body in enumerate(turns):
            message_id = f"{n:02}/{position}"
            text = f"{quote_text(text)}\n\n{body}"
            rows.append((message_id, position, "user", text))
            expected.add((message_id, f"{n:02}/0", parent_id, position))
            parent_id = message_id
    linked_df = link_replies(make_messages_df(spark, rows))
    assert {
        *values(linked_df, "message_id", "conversation_id", "parent_id", "position")
    } == expected


def test_handles_nulls_duplicates_and_circular_quotes(spark, at_scale):
    long_text = prose(1, 50_000)
    rows = [
        (None, None, None, None),
        (None, None, None, long_text),
        *[("copy", 1, "user", f"{'>' * 5000} {long_text}")] * 2,
        ("a", 2, "user", "> from b\nfrom a"),
        ("b", 2, "user", "> from a\nfrom b"),
    ]
    linked_df = link_replies(make_messages_df(spark, rows))
    assert values(linked_df, *THREAD_COLUMNS, "text") == [
        ("a", "a", None, None, 0, 0, "from a"),
        ("b", "a", "a", 1, 1, 1, "from b"),
        ("copy", None, None, 5000, 1, 1, ""),
        (None, None, None, None, 0, 0, ""),
        (None, None, None, None, 0, 0, long_text),
    ]
    assert build_transcripts(linked_df).count() == 3


def test_empty_input(spark):
    assert build_transcripts(link_replies(make_messages_df(spark, []))).collect() == []
