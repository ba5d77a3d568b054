"""Column names shared by all jobs."""

LABEL = "is_fraud"

NAME_AND_LOCATION_COLUMNS = ("first_name", "last_name", "city", "state")
ATTRIBUTE_COLUMNS = (*NAME_AND_LOCATION_COLUMNS, "specialty")

COST = "total_drug_cost"
MEASURES = (COST, "total_claim_count", "total_day_supply")
AGGREGATE_COLUMNS = tuple(
    f"{measure}_{stat}" for measure in MEASURES for stat in ("sum", "mean", "max")
)
PAYMENT_TOTAL = "total_payment_sum"

# Maps each spread feature (max minus mean) to the measure it is computed from.
SPREAD_FEATURES = {
    "drug_max_minus_mean": "total_drug_cost",
    "claim_max_minus_mean": "total_claim_count",
    "supply_max_minus_mean": "total_day_supply",
}
BASE_FEATURES = (*AGGREGATE_COLUMNS, PAYMENT_TOTAL, *SPREAD_FEATURES)
MODEL_FEATURES = (*BASE_FEATURES, "drug_sum", "spec_weight")

# Provider summary columns used to cluster providers.
CLUSTER_FEATURES = (
    "total_claim_count",
    "total_drug_cost",
    "bene_count",
    "brand_claim_count",
    "generic_claim_count",
    "lis_claim_count",
    "opioid_claim_count",
    "la_opioid_claim_count",
    "antibiotic_claim_count",
    "antipsych_claim_count_ge65",
    "beneficiary_average_risk_score",
)
