"""Test that change batches touch only the affected partitions and match a full load.

All readers and billing ids are synthetic.
"""

import random

from readerbase.jobs import erase, refresh, screening, tenants
from readerbase.operators import joins
from readerbase.operators.joins import KeyFilter
from readerbase.sources.schemas import SUBSCRIPTIONS, USER_ACCOUNTS
from tests.plans import get_metric, recorded_writes, find_table_scans
from tests.support import make_df, collect_by_key, may_datetime, values

TABLE_AND_QUARANTINE = (SUBSCRIPTIONS.name, SUBSCRIPTIONS.quarantine)


def version(key, customer_id, day, user_id="ann", **overrides):
    ids = {
        "subscription_id": key,
        "user_id": user_id,
        "billing_customer_id": customer_id,
    }
    return {**ids, "updated_at": may_datetime(day), **overrides}


def write_accounts(warehouse, *user_ids):
    accounts_df = make_df(
        warehouse.spark, USER_ACCOUNTS, [{"user_id": user_id} for user_id in user_ids]
    )
    warehouse.replace(USER_ACCOUNTS.name, accounts_df)


def folders(warehouse):
    return {
        folder
        for name in TABLE_AND_QUARANTINE
        if warehouse.has(name)
        for folder in warehouse.folders(name)
    }


def get_validation_results(warehouse):
    loaded_df, quarantined_df = map(warehouse.read, TABLE_AND_QUARANTINE)
    rows = collect_by_key(
        loaded_df.unionByName(quarantined_df, allowMissingColumns=True),
        "subscription_id",
    )
    return {key: (row.updated_at, row.reason) for key, row in rows.items()}


def reference_validation_results(versions, account_ids):
    sorted_versions = sorted(versions, key=lambda row: row["updated_at"])
    latest_by_key = {row["subscription_id"]: row for row in sorted_versions}
    seen_customer_ids = set()
    expected = {}
    for key in sorted(latest_by_key, key=str):
        row, reason = latest_by_key[key], None
        if key is None or row["status"] == "paused":
            reason = "invalid"
        elif row["user_id"] not in account_ids:
            reason = "orphaned"
        elif row["billing_customer_id"] in seen_customer_ids:
            reason = "conflicting"
        else:
            seen_customer_ids.add(row["billing_customer_id"])
        expected[key] = row["updated_at"], reason
    return expected


def test_random_change_batches_match_reference_validation_results(
    spark, warehouse, monkeypatch
):
    rng = random.Random(5)
    user_ids = ("ann", "bob", "cy")
    versions = [
        version(key, f"c{rng.randrange(25)}", day, rng.choice(user_ids), status=status)
        for key in (None, *(f"s{i:02d}" for i in range(50)))
        for day, status in enumerate(
            rng.choices(["active", "paused"], [6, 1], k=3), start=1
        )
    ]
    null_key_row = versions[2]
    rng.shuffle(versions)
    account_ids = {"ann", "bob"}
    seen_versions = versions[:120]
    write_accounts(warehouse, *account_ids)
    screening.validate_and_replace(
        warehouse, SUBSCRIPTIONS, make_df(spark, SUBSCRIPTIONS, seen_versions)
    )
    # The second batch overlaps the first and finds conflicting rows by a join, not by pushdown.
    for start, toggled_user_id, max_pushed_values in (
        (120, "cy", 500),
        (130, "bob", 0),
    ):
        monkeypatch.setattr(joins, "MAX_PUSHED_VALUES", max_pushed_values)
        batch = [*versions[start : start + 15], null_key_row]
        account_ids = account_ids ^ {toggled_user_id}
        write_accounts(warehouse, *account_ids)
        changed_account_filters = [
            KeyFilter(spark.sql(f"SELECT '{toggled_user_id}' AS user_id"))
        ]
        batch_df = make_df(spark, SUBSCRIPTIONS, batch)
        screening.validate_and_merge(
            warehouse, SUBSCRIPTIONS, batch_df, changed_account_filters
        )
        seen_versions += batch
        assert get_validation_results(warehouse) == reference_validation_results(
            seen_versions, account_ids
        )


def test_resolved_unique_conflict_loads_quarantined_row_and_skips_other_partitions(
    spark, warehouse, at_scale
):
    write_accounts(warehouse, "ann")
    existing_rows = [version(f"s{i}", f"c{i}", 1) for i in range(200)]
    initial_df = make_df(
        spark, SUBSCRIPTIONS, [*existing_rows, version("waiting", "c7", 1)]
    )
    screening.validate_and_replace(warehouse, SUBSCRIPTIONS, initial_df)
    before = set(warehouse.folders(SUBSCRIPTIONS.name))
    update_df = make_df(spark, SUBSCRIPTIONS, [version("s7", "another", 2)])
    screening.validate_and_merge(warehouse, SUBSCRIPTIONS, update_df)
    results = get_validation_results(warehouse)
    assert (results["s7"], results["waiting"], len(results)) == (
        (may_datetime(2), None),
        (may_datetime(1), None),
        201,
    )
    assert (
        len(before) == warehouse.key_partitions
        and len(before - folders(warehouse)) <= 2
    )


def test_unvalidated_merge_of_one_key_reads_and_rewrites_one_partition(
    spark, warehouse, monkeypatch, at_scale
):
    existing_rows = [version(f"s{i}", f"c{i}", 1) for i in range(200)]
    refresh.merge_subscriptions(warehouse, make_df(spark, SUBSCRIPTIONS, existing_rows))
    before = folders(warehouse)
    update_df = make_df(spark, SUBSCRIPTIONS, [version("s7", "c7", 2)])
    with recorded_writes(monkeypatch, spark) as written_dfs:
        merged_df = refresh.merge_subscriptions(warehouse, update_df)
    assert values(merged_df, "action") == ["unchanged"] * 199 + ["updated"]
    assert len(before ^ folders(warehouse)) == 2
    assert {
        get_metric(scan, "numFiles")
        for scan in find_table_scans(written_dfs, "subscriptions")
    } == {1}
    assert warehouse.columns("subscriptions") == [*SUBSCRIPTIONS.columns]


def test_validation_stays_current_after_erasure_and_compaction_but_not_unvalidated_merge(
    spark, warehouse
):
    assert not screening.is_validation_current(warehouse)
    write_accounts(warehouse, "ann", "bob")
    screening.record_validated_revisions(warehouse)
    erase.erase_users(warehouse, spark.sql("SELECT 'bob' AS user_id"))
    tenants.compact(warehouse, "user_accounts")
    assert screening.is_validation_current(warehouse)
    refresh.merge_accounts(
        warehouse, make_df(spark, USER_ACCOUNTS, [{"user_id": "cy"}])
    )
    assert not screening.is_validation_current(warehouse)
    hashed_df = warehouse.read("user_accounts").filter("hashed_email IS NOT NULL")
    assert values(hashed_df, "user_id") == ["ann", "cy"]
