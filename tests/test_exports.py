"""Test export file ingestion against a line-by-line reference loader in plain Python.

The malformed lines in this module are synthetic test data.
"""

import csv
import gzip
import json
import random
import re
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from readerbase.jobs.ingest import REJECTED_LINES, ingest_export
from readerbase.plans.loading import ingest_affiliate_export, ingest_web_export
from readerbase.sources.exports import AFFILIATE_EXPORT, WEB_EXPORT
from readerbase.sources.files import HadoopStorage
from readerbase.sources.landing import (
    EXPORT_LINES,
    write_archive_to_landing,
    read_lines,
)
from readerbase.sources.schemas import AFFILIATE_CLICKS, USER_ACCOUNTS, WEB_EVENTS
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    make_df,
    may_datetime,
    read_feed,
    session_options,
    stopped_at,
    values,
    write_feeds,
)

EVENT = {
    "event_id": "e1",
    "user_id": "ann",
    "user_pseudo_id": "d1",
    "event_name": "page_view",
    "event_date": "2026-03-08",
    "event_timestamp": "2026-03-08T02:30:00.000001",
}
CLICK = ["c1", "ann", "shop", "books", "2026-03-08 02:30:00", "true", "t1", "12.50"]
QUERIES = {WEB_EXPORT: ingest_web_export, AFFILIATE_EXPORT: ingest_affiliate_export}
parametrize_exports = pytest.mark.parametrize(
    "export", QUERIES, ids=lambda export: export.feed
)


def parse_strict_timestamp(text, fmt):
    parsed = datetime.strptime(text, fmt)
    if parsed.strftime(fmt.replace("%Y", f"{parsed.year:04d}")) != text:
        raise ValueError(text)
    return parsed


def parse_event(line):
    record = json.loads(line, parse_constant=int)
    event = {name: record.get(name) for name in WEB_EVENTS.columns[:-1]}
    for name, value in event.items():
        expected_type = {"engagement_time_msec": int, "is_bounce": bool}.get(name, str)
        if value is not None and type(value) is not expected_type:
            raise ValueError(name)
    if not -(2**31) <= (event["engagement_time_msec"] or 0) < 2**31:
        raise ValueError("overflow")
    if event["event_date"] is not None:
        event["event_date"] = parse_strict_timestamp(
            event["event_date"], "%Y-%m-%d"
        ).date()
    if event["event_timestamp"] is not None:
        event["event_timestamp"] = parse_strict_timestamp(
            event["event_timestamp"], "%Y-%m-%dT%H:%M:%S.%f"
        )
    return event


def parse_click(line):
    [fields] = csv.reader([line], strict=True)
    remaining = line + ","
    for field in fields:
        serialized = (
            '"' + field.replace('"', '""') + '"'
            if remaining[0] == '"' or '"' in field
            else field
        )
        if not remaining.startswith(serialized + ","):
            raise ValueError("stray quote")
        remaining = remaining[len(serialized) + 1 :]
    click = dict(
        zip(AFFILIATE_CLICKS.columns[:-1], [f or None for f in fields], strict=True)
    )
    click["converted"] = {"true": True, "false": False, None: None}[click["converted"]]
    if click["click_timestamp"]:
        click["click_timestamp"] = parse_strict_timestamp(
            click["click_timestamp"], "%Y-%m-%d %H:%M:%S"
        )
    if text := click["transaction_amount"]:
        decimal_match = re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text)
        if (
            not decimal_match
            or abs(Decimal(text)) >= 10**8
            or round(Decimal(text), 2) != Decimal(text)
        ):
            raise ValueError(text)
        click["transaction_amount"] = round(Decimal(text), 2) + 0
    return click


def reference_load(feeds_dir, export):
    table = export.table
    parse = parse_event if export is WEB_EXPORT else parse_click
    account_ids = {
        account["user_id"] for account in read_feed(feeds_dir, USER_ACCOUNTS)
    }
    seen_keys = {row[table.key] for row in read_feed(feeds_dir, table)}
    lines = sorted(
        read_feed(feeds_dir, EXPORT_LINES),
        key=lambda row: (row["file_name"], row["line_no"]),
    )
    for line in lines:
        if line["feed"] != export.feed or line["line_no"] <= export.header_lines:
            continue
        try:
            record = parse(line["line_text"])
        except (ValueError, KeyError, AttributeError, csv.Error):
            status, row_values = "malformed", [None] * (len(table.columns) - 1)
        else:
            fields = table.fields[:-1]
            row_values = [
                f.default if record[f.name] is None else record[f.name] for f in fields
            ]
            if any(map(breaks, fields, row_values)):
                status = "invalid"
            elif record["user_id"] not in {None, *account_ids}:
                status = "orphan"
            else:
                status = "duplicate" if row_values[0] in seen_keys else "loaded"
                seen_keys.add(row_values[0])
        yield (
            line["file_name"],
            line["line_no"],
            status,
            *row_values,
            line["landed_at"],
        )


def breaks(field, value):
    if value is None:
        return field.required
    return (
        field.allowed
        and value not in field.allowed
        or field.width
        and len(value) > field.width
    )


def make_edge_case_event_lines():
    overrides = [
        *(
            {"engagement_time_msec": n}
            for n in (None, -(2**31), 2**31, 10**30, 1.0, "7", True)
        ),
        *({"is_bounce": flag} for flag in (None, True, "true", 0)),
        *(
            {"event_date": day}
            for day in (None, "", "2026-02-30", "2026-3-8", "0000-01-01", 5)
        ),
        *(
            {"event_timestamp": f"2026-03-08{time_part}"}
            for time_part in ("T02:30:00", " 02:30:00.000000", "T24:00:00.000000")
        ),
        *(
            {"user_id": user_id}
            for user_id in (None, "", "stranger", 7, ["ann"], {"id": "ann"})
        ),
        *({"session_id": text} for text in ("", "é" * 64, "\U0001d42e" * 64, "s" * 65)),
        *({"page_path": text} for text in ("null", 'a"b\\c\n', "/" * 50_000)),
        {"page_category": "Sports"},
        {
            "EVENT_ID": 3,
            "created_at": [],
            "error": "x",
            "list": {"deep": [1, {"a": None}]},
        },
        {"extra": float("nan")},
    ]
    lines = [
        json.dumps(EVENT | {"event_id": f"n{n}"} | override)
        for n, override in enumerate(overrides)
    ]
    valid = json.dumps(EVENT)
    lines += [valid, valid, f" {valid} ", json.dumps(EVENT | {"event_id": "stored"})]
    lines += [
        "",
        " ",
        "null",
        "7",
        "{}",
        f"[{valid}]",
        valid + "x",
        valid * 2,
        f"{valid},{valid}",
    ]
    lines += [valid + "]}", valid + ",", valid + '],"more":[', '],"list":[' + valid]
    return lines + [valid.replace('"', "'"), valid[:-1] + ',"event_id":"last wins"}']


def make_edge_case_click_lines():
    overrides = [
        *(
            (2, name)
            for name in ('"a,""b"""', '""', '""""', 'a"b', '"a"b', '"a', ' "a"')
        ),
        *((2, name) for name in (" a ", "a\\", "\0")),
        *(
            (2, name)
            for name in (
                '"' + 'x""' * 20_000 + '"',
                '"a\\"',
                '"a\\""b"',
                "#a",
                "é" * 100,
            )
        ),
        *((4, timestamp) for timestamp in ("", "2026-02-30 10:00:00")),
        *(
            (4, timestamp)
            for timestamp in ("2026-03-08T02:30:00", "2026-03-08 02:30:60")
        ),
        *((5, flag) for flag in ("", '"false"', "TRUE", "1", "true ")),
        *((7, amount) for amount in ("", "-3", "1.500", "99999999.99")),
        *((7, amount) for amount in ("1.505", "1e2", '"12,50"', " 1")),
        *((7, amount) for amount in ("100000000", "NaN", "٣", "007.5", "1,extra")),
        *((0, key) for key in ("", "stored", "#1", "\0a", " ")),
        *((1, user_id) for user_id in ("", "stranger", "ann ")),
        (3, "Books"),
    ]
    lines = [
        "header",
        ",".join(CLICK),
        ",".join(CLICK),
        "",
        ",,,,,,,",
        ",".join(CLICK[:7]),
    ]
    for i, (field_index, text) in enumerate(overrides):
        fields = [f"n{i}", *CLICK[1:]]
        fields[field_index] = text
        lines.append(",".join(fields))
    return lines


def fuzz_line(line, count):
    rng = random.Random(3)
    for _ in range(count):
        offset = rng.randrange(len(line))
        noise = rng.choice(['"', ",", "}", "{", "0", " ", "\\", ""])
        yield line[:offset] + rng.choice(
            ["", noise + line[offset:], noise + line[offset + 1 :]]
        )


def make_archive_rows(feed, lines, file_name="day one.txt"):
    return [
        {"file_name": file_name, "line_no": line_no, "feed": feed, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]


@parametrize_exports
def test_realistic_exports_match_reference(spark, data_dir, export):
    expected = list(reference_load(data_dir, export))
    assert {"loaded", "malformed", "duplicate"} <= {line[2] for line in expected}
    assert_same_rows(QUERIES[export](spark, data_dir).collect(), expected)


@parametrize_exports
def test_edge_case_and_fuzzed_lines_match_reference(spark, tmp_path, at_scale, export):
    full_event = json.dumps(
        EVENT | {"engagement_time_msec": 12, "is_bounce": True, "extra": [1]}
    )
    tables = {
        USER_ACCOUNTS: [{"user_id": "ann"}],
        export.table: [{export.table.key: "stored"}],
        EXPORT_LINES: make_archive_rows("web", make_edge_case_event_lines(), "b.jsonl")
        + make_archive_rows("web", fuzz_line(full_event, 400), "c.jsonl")
        + make_archive_rows("affiliate", make_edge_case_click_lines(), "b.csv")
        + make_archive_rows(
            "affiliate",
            fuzz_line('c7,ann,"a,""b""",,2026-03-08 02:30:00,true,"",1.5', 400),
        ),
    }
    feeds_dir = write_feeds(tmp_path, tables)
    with session_options(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_same_rows(
            QUERIES[export](spark, feeds_dir).collect(),
            reference_load(feeds_dir, export),
        )


def test_archived_lines_round_trip_through_landing_directory(spark, tmp_path):
    rows = make_archive_rows("web", ["", " padded ", "é\t", ""], "a_b=c%20 é/../*.txt")
    rows += make_archive_rows("web", ["x"], file_name="")
    dst_gap_time = datetime(2026, 3, 8, 2, 30, 0, 9)
    rows += [
        {
            "file_name": "gaps",
            "line_no": line_no,
            "landed_at": landed_at,
            "line_text": str(line_no),
        }
        for line_no, landed_at in [
            (2, may_datetime(1)),
            (3, may_datetime(1)),
            (4, dst_gap_time),
            (5, may_datetime(1)),
        ]
    ]
    rows += [
        {"file_name": "long", "line_no": line_no} for line_no in range(499_998, 500_003)
    ]
    lines_df = make_df(spark, EXPORT_LINES, rows).drop("feed")
    with session_options(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        write_archive_to_landing(lines_df, str(tmp_path / "landing"))
        assert values(read_lines(spark, str(tmp_path / "landing"))) == values(lines_df)


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    text = "".join(f"{line_no}\r\n" for line_no in range(1, 3001))
    (tmp_path / "big.csv").write_text(text, newline="")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(text.encode()))
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = read_lines(spark, str(tmp_path)).collect()
    assert len(lines) == 6000 and {line.file_name for line in lines} == {
        "big.csv",
        "packed.csv.gz",
    }
    assert all(line.line_text == str(line.line_no) for line in lines)


def test_ingest_partitions_by_date_quarantines_bad_lines_and_is_idempotent(
    spark, warehouse, monkeypatch
):
    accounts_df = make_df(spark, USER_ACCOUNTS, [{"user_id": "ann"}])
    raw_lines = [
        json.dumps(EVENT),
        '{"event_id": "cut',
        json.dumps(EVENT | {"event_name": None}),
    ]

    def ingest(file_name):
        lines_df = make_df(
            spark, EXPORT_LINES, make_archive_rows("web", raw_lines, file_name)
        ).drop("feed")
        return ingest_export(warehouse, WEB_EXPORT, lines_df, accounts_df)

    with stopped_at(monkeypatch, HadoopStorage, "create_text"), pytest.raises(
        SimulatedCrash
    ):
        ingest("monday")
    assert warehouse.tables() == []

    assert ingest("monday").rows_written == 1
    assert ingest("monday").rows_written == 0
    [partition_dir] = map(Path, warehouse.folders("web_events"))
    assert partition_dir.name == "event_date=2026-03-08" and partition_dir.is_dir()
    rejected_df = warehouse.read(REJECTED_LINES)
    assert values(
        rejected_df, "line_no", "reason", "line_text", "broken_rules.rule"
    ) == [
        (2, "malformed", raw_lines[1], None),
        (3, "invalid", raw_lines[2], ["not_null"]),
    ]

    resend_result = ingest("monday, sent again")
    assert values(resend_result.lines, "status") == [
        "duplicate",
        "invalid",
        "malformed",
    ]
    assert resend_result.rows_written == 0 and warehouse.read("web_events").count() == 1
