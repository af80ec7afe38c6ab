"""Tests for SQL expression helpers and settings."""

import math
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from readerbase.functions import (
    checked,
    double,
    email_hash,
    literal,
    mean,
    ordinal,
    ratio,
)
from readerbase.settings import DEFAULTS, PropensityWeights, SelectionWeights, Settings
from readerbase.sources.store_schema import FEATURE_STORE, MODEL_COLUMNS, MODEL_FEATURES


def evaluate(spark, *expressions):
    return list(spark.range(1).selectExpr(*expressions).first())


def test_literals_round_trip(spark):
    originals = [
        "it's",
        "back\\slash",
        "${env:HOME}",
        "",
        "é\n",
        -3,
        True,
        None,
        Decimal("0.10"),
    ]
    originals += [date(2026, 6, 1), datetime(2026, 3, 8, 2, 30, 0, 7)]
    assert evaluate(spark, *map(literal, originals)) == originals


def test_thresholds_are_decimals_and_model_values_are_doubles(spark):
    results = evaluate(
        spark, literal(0.15), literal(1e-7), f"1 - {double(-0.1)}", double(5e-324)
    )
    assert results == [Decimal("0.15"), Decimal("0.0000001"), 1.1, 5e-324]


def test_ratios_round_half_away_from_zero(spark):
    grid_df = spark.range(161 * 160).selectExpr(
        "id DIV 160 - 80 AS n", "id % 160 + 1 AS d"
    )
    for n, d, rounded in grid_df.selectExpr(
        "n", "d", ratio("n", "d", "decimal(8,4)")
    ).collect():
        unscaled = math.floor(abs(Fraction(n, d)) * 10_000 + Fraction(1, 2))
        assert rounded == Decimal(unscaled if n >= 0 else -unscaled).scaleb(-4)


def test_ratio_handles_large_counts_and_zero_denominator(spark):
    just_below_half = ratio("499999999999", "10000000000000", "decimal(4,1)")
    results = evaluate(
        spark, just_below_half, ratio("5", "2", "bigint"), ratio("1", "0", "int")
    )
    assert results == [Decimal("0.0"), 3, None]


def test_mean_is_rounded_only_once(spark):
    rates_df = spark.range(30_000).selectExpr(
        "CAST(if(id = 0, 0.0004, 0.0005) AS decimal(5,4)) AS r"
    )
    assert rates_df.selectExpr(mean("r", "decimal(5,3)")).first()[0] == Decimal("0.000")


def test_checked_cast_accepts_in_range_values(spark):
    cases = [
        ("2147483647L", "int"),
        ("-9999.99994", "decimal(8,4)"),
        ("NULL", "smallint"),
    ]
    results = evaluate(spark, *(checked(*case, "'x'") for case in cases))
    assert results == [2**31 - 1, Decimal("-9999.9999"), 0]


@pytest.mark.parametrize(
    ("value", "kind"), [("2147483648", "int"), ("9999.99995", "decimal(8,4)")]
)
def test_checked_cast_raises_descriptive_error_on_overflow(spark, value, kind):
    with pytest.raises(
        PySparkException, match=f"depth of ann is {value}, which does not fit"
    ):
        evaluate(spark, checked(value, kind, "'depth of ann'"))


def test_email_hash_ignores_case_and_padding(spark):
    expected = sha256("zoë@mail.example".encode()).hexdigest()
    assert evaluate(spark, email_hash("' ZOË@Mail.example  '")) == [expected]


def test_ordinal_scores_unknown_levels_as_zero(spark):
    scores = [
        ordinal(value, ["low", "high"])
        for value in ("'high'", "'High'", "string(NULL)")
    ]
    assert evaluate(spark, *scores) == [2, 0, 0]


def test_feature_store_schema_column_counts():
    assert (len(FEATURE_STORE.columns), len(MODEL_FEATURES), len(MODEL_COLUMNS)) == (
        64,
        46,
        10,
    )


def test_tenant_settings_override_only_specified_keys():
    settings = Settings.from_toml("""
        as_of = 2026-07-06
        [clustering]
        k_max = 12
        [personas.churn]
        features = { bounce_rate = 0.5, active_days = -0.5 }
        [[personas.cold_start_rules]]
        label = "shopper_cold_start"
        condition = "total_transactions > 0"
        """)
    assert settings.run_time == datetime(2026, 7, 6)
    assert (settings.clustering.k_min, settings.clustering.k_max) == (5, 12)
    assert settings.personas.churn.features == {"bounce_rate": 0.5, "active_days": -0.5}
    assert [rule.label for rule in settings.personas.cold_start_rules] == [
        "shopper_cold_start"
    ]
    assert settings.personas.commerce == DEFAULTS.personas.commerce


def test_example_settings_load():
    example_path = Path(__file__).parents[1] / "tenant.example.toml"
    assert Settings.from_toml(example_path.read_text()).clustering.k_max == 12


@pytest.mark.parametrize(
    "text",
    [
        "[clustering]\nk_mx = 3",
        "[clustering]\nk_min = 20",
        "[personas.commerce]\nnear = { high_value_shopper = 0.9 }",
        "[clustering.selection_weights]\nstability = 0.5",
    ],
)
def test_invalid_settings_are_rejected(text):
    with pytest.raises(ValueError):
        Settings.from_toml(text)


def test_weight_magnitudes_must_sum_to_one():
    PropensityWeights({"open_rate": 0.6, "bounce_rate": -0.4})
    with pytest.raises(ValueError, match="sum to 1"):
        PropensityWeights({"open_rate": 1.4, "bounce_rate": -0.4})
    with pytest.raises(ValueError, match="sum to 1"):
        SelectionWeights(silhouette=1.0)
