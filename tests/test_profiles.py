"""Tests for the claims-to-features pipeline, using hand-computed values for three providers."""

from math import log10

import pytest
from pyspark.sql import functions as F

from rxscreen.functions.keys import assign_split
from rxscreen.models.feature_state import FeatureState, build_labelled_features
from rxscreen.operators import drug_features
from rxscreen.operators.features import (
    assemble_features,
    log_scale,
    specialty_fraud_counts,
)
from rxscreen.operators.labels import join_fraud_label, label_providers
from rxscreen.operators.payments import join_payments, payment_totals, rank_payments
from rxscreen.operators.profiles import build_all_profiles, build_unique_profiles
from rxscreen.plans.drugs import pivot_drug_features
from rxscreen.runtime import create_local_df
from rxscreen.sources.layouts import CLAIMS, EXCLUSIONS, PAYMENTS, MissingColumnError
from rxscreen.sources.store import Store
from tests.builders import (
    make_claim_line,
    make_payment,
    make_person,
    make_source_df,
    make_source_table,
)
from tests.comparison import assert_rows_equal

ANA = make_person("ANA", "LEE")
BO = make_person("BO", "KIM")
ELM = make_person(None, "ELM, INC")
COST_COLUMN = "total_drug_cost"


@pytest.fixture
def claims(spark):
    rows = [
        make_claim_line(
            2,
            101,
            "ALPHA",
            900,
            13,
            600,
            **{**ANA, "city": "ELSEWHERE"},
            specialty="Heart",
        ),
        make_claim_line(1, 101, "ALPHA", 99, 11, 300, **ANA, specialty="Heart"),
        make_claim_line(3, 102, "ALPHA", 9, 20, 90, **BO, specialty="Heart"),
        make_claim_line(4, 102, "BETA 0.5-MG", 90, 30, 900, **BO, specialty="Heart"),
        make_claim_line(5, 103, None, None, 12, 30, **ELM),
        make_claim_line(6, None, "ALPHA", 1, 1, 1, **BO),
    ]
    return make_source_df(spark, CLAIMS, rows)


@pytest.fixture
def payments(spark):
    amount_recipient_pairs = [
        (900, make_person("Ana", "Lee")),
        (99, ANA),
        (1000, BO),
        (50, ELM),
    ]
    return make_source_df(
        spark,
        PAYMENTS,
        [make_payment(i, *pair) for i, pair in enumerate(amount_recipient_pairs)],
    )


@pytest.fixture
def exclusions(spark):
    return make_source_df(
        spark, EXCLUSIONS, [{"npi": npi} for npi in (102, 102, 0, 999, None)]
    )


@pytest.fixture
def selected(spark):
    rows = [
        (drug, COST_COLUMN, f"{drug}_{COST_COLUMN}")
        for drug in ("ALPHA", "alpha", "BETA 0.5-MG")
    ]
    return create_local_df(
        spark, rows, "drug_name string, measure string, feature string"
    )


def test_each_location_profile_aggregates_all_provider_claims(claims):
    profiles = build_all_profiles(claims).select(
        "npi", "city", f"{COST_COLUMN}_sum", f"{COST_COLUMN}_mean"
    )
    expected = [(101, "AVIL", 999.0, 499.5), (101, "ELSEWHERE", 999.0, 499.5)]
    assert_rows_equal(
        profiles, [*expected, (102, "AVIL", 99.0, 49.5), (103, "AVIL", 0.0, None)]
    )


@pytest.mark.parametrize(("normalize_keys", "total"), [(True, 999.0), (False, 99.0)])
def test_payments_join_on_name_and_location(claims, payments, normalize_keys, total):
    totals = payment_totals(payments, normalize_keys)
    joined = join_payments(build_unique_profiles(claims), totals, normalize_keys)
    assert_rows_equal(
        joined.select("npi", "total_payment_sum"),
        [(101, total), (102, 1e3), (103, None)],
    )


def test_payment_totals_are_ranked_numerically(payments):
    ranked = rank_payments(payment_totals(payments))
    assert_rows_equal(
        ranked.select("first_name", "payment_rank"), [("BO", 1), ("ANA", 2)]
    )


def test_label_providers_deduplicates_and_fills_nulls(claims, payments, exclusions):
    labelled = label_providers(claims, payments, exclusions)
    assert_rows_equal(
        labelled.select("npi", "first_name", "city", f"{COST_COLUMN}_max", "is_fraud"),
        [
            (101, "ANA", "AVIL", 900.0, 0),
            (102, "BO", "AVIL", 90.0, 1),
            (103, "NA", "AVIL", 0.0, 0),
        ],
    )


def test_label_join_without_dedupe_repeats_provider_per_exclusion(claims, exclusions):
    labelled = join_fraud_label(build_unique_profiles(claims), exclusions, dedupe=False)
    assert_rows_equal(
        labelled.select("npi", "is_fraud"),
        [(101, None), (102, 1), (102, 1), (103, None)],
    )


def test_features(claims, payments, exclusions, selected):
    providers = build_labelled_features(claims, payments, exclusions)
    features = FeatureState(selected, specialty_fraud_counts(providers)).apply(
        providers, claims
    )
    feature_names = (
        f"{COST_COLUMN}_sum",
        "drug_max_minus_mean",
        "drug_sum",
        "drug_mean",
        "drug_variance",
    )
    assert_rows_equal(
        features.select("npi", *feature_names, "spec_weight"),
        [
            (101, 3.0, log10(901 / 500.5), 2.0, 2.0, None, 1.0),
            (102, 2.0, log10(91 / 50.5), 2.0, log10(50.5), 3280.5, 1.0),
            (103, 0.0, 0.0, 0.0, None, None, 0.0),
        ],
    )


def test_stored_wide_table_preserves_all_providers_and_feature_names(
    spark, claims, selected
):
    cells = drug_features.build_drug_cells(claims, selected)
    feature_names = drug_features.get_feature_names(selected)
    store = Store(spark)
    store.publish(
        "wide",
        drug_features.pivot_drug_features(
            build_unique_profiles(claims), cells, feature_names
        ),
    )
    wide = spark.read.parquet(store.table("wide").latest_folder())

    assert list(drug_features.get_wide_column_mapping(wide).values()) == feature_names
    assert_rows_equal(
        wide, [(101, 99.0, None, None), (102, 9.0, 90.0, None), (103, None, None, None)]
    )


def test_log_scale_returns_zero_for_null_and_out_of_domain_values(spark):
    df = create_local_df(spark, zip([-5.0, -1.0, -0.9, None, 9.0]), "x double")
    assert_rows_equal(log_scale(df, ["x"]), zip([0.0, 0.0, -1.0, 0.0, 1.0]))


def test_features_are_assembled_in_the_given_order(spark):
    assembled = assemble_features(
        create_local_df(spark, [(1.0, 2.0)], "a double, b double"), ["b", "a"]
    )
    assert list(assembled.first().features) == [2.0, 1.0]


@pytest.mark.parametrize("share", [0.0, 0.3, 0.8])
def test_split_matches_requested_validation_fraction(spark, share):
    is_validation = assign_split(F.col("id"), share) == "valid"
    assert spark.range(50_000).where(is_validation).count() / 50_000 == pytest.approx(
        share, abs=0.01
    )


def test_missing_column_error_names_source_and_columns(spark):
    raw = spark.createDataFrame(make_source_table(CLAIMS, [])).drop("drug_name", "npi")
    with pytest.raises(
        MissingColumnError, match="'claims' lacks the column.s. npi, drug_name;"
    ):
        CLAIMS.conform(raw)


def test_missing_optional_column_raises_only_when_required(spark):
    raw = spark.createDataFrame(make_source_table(PAYMENTS, [])).drop(
        "physician_profile_id"
    )
    assert "total_payment" in PAYMENTS.conform(raw).columns
    with pytest.raises(MissingColumnError, match="physician_profile_id"):
        PAYMENTS.requiring("physician_profile_id").conform(raw)


def test_stored_wide_table_matches_long_format_result(spark, awkward_data, tmp_path):
    store = Store(spark, tmp_path)
    cells = pivot_drug_features(spark, awkward_data, store.root)
    column_mapping = dict(store.read("drug_feature_names").collect())
    wide = store.read("drug_features").toPandas().rename(columns=column_mapping)
    assert_rows_equal(cells, wide.melt("npi").dropna().itertuples(index=False))
