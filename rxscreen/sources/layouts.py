"""Source schemas and their mappings to the canonical column names used by jobs."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from rxscreen.columns import CLUSTER_FEATURES, COST
from rxscreen.functions.keys import quoted
from rxscreen.operators.prepare import cast_columns, rename_columns

MONEY = "decimal(18,2)"
ROW_ID_COLUMNS = ("line_no", "record_id")


class MissingColumnError(ValueError):
    """Raised when a source is missing a required column."""


def require_columns(df: DataFrame, required_cols: Iterable[str], source: str) -> None:
    """Raise :class:`MissingColumnError` if columns are missing, naming them and the source."""
    available_cols = df.columns
    missing_cols = [name for name in required_cols if name not in available_cols]
    if missing_cols:
        raise MissingColumnError(
            f"Source '{source}' lacks the column(s) {', '.join(missing_cols)}; "
            f"it has {', '.join(available_cols)}."
        )


@dataclass(frozen=True)
class Field:
    """A source column, identified by its header. Optional fields are needed only by some jobs."""

    header: str
    data_type: str = "string"
    alias: str | None = None
    optional: bool = False

    @property
    def name(self) -> str:
        """The canonical column name used by jobs."""
        return self.alias or self.header


@dataclass(frozen=True)
class Layout:
    """The schema of a source type, including whether undeclared columns are preserved."""

    name: str
    fields: tuple[Field, ...]
    keeps_other_columns: bool = False

    @property
    def schema(self) -> str:
        """The DDL schema string, using the source's header names."""
        return ", ".join(f"{field.header} {field.data_type}" for field in self.fields)

    @property
    def required_headers(self) -> list[str]:
        """The headers required to load the source."""
        return [field.header for field in self.fields if not field.optional]

    def requiring(self, *names: str) -> Layout:
        """Return a copy of this layout with the given optional columns marked as required."""
        fields = (
            replace(f, optional=False) if f.name in names else f for f in self.fields
        )
        return replace(self, fields=tuple(fields))

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate the source columns, cast them to their declared types and apply canonical names.

        Also accepts tables written by CSV ingestion. These already use canonical names, and their
        ``record_no`` is mapped to ``line_no`` or ``record_id``.
        """
        name_to_header = {
            "record_no" if f.name in ROW_ID_COLUMNS else f.name: f.header
            for f in self.fields
        }
        if renames := {
            name: h for name, h in name_to_header.items() if h not in df.columns
        }:
            df = rename_columns(df, renames)
        require_columns(df, self.required_headers, self.name)
        available_cols = set(df.columns)
        fields = [field for field in self.fields if field.header in available_cols]
        if not self.keeps_other_columns:
            df = df.selectExpr(*(quoted(field.header) for field in fields))
        typed_df = cast_columns(df, {field.header: field.data_type for field in fields})
        return rename_columns(typed_df, {field.header: field.name for field in fields})


_CLAIM_FIELDS = (
    Field("npi", "bigint"),
    Field("nppes_provider_first_name", alias="first_name"),
    Field("nppes_provider_last_org_name", alias="last_name"),
    Field("nppes_provider_city", alias="city"),
    Field("nppes_provider_state", alias="state"),
    Field("specialty_description", alias="specialty"),
    Field("drug_name"),
    Field("generic_name"),
    Field("total_drug_cost", MONEY),
    Field("total_claim_count", "bigint"),
    Field("total_day_supply", "bigint"),
)
_PAYMENT_FIELDS = (
    Field("physician_first_name", alias="first_name"),
    Field("physician_last_name", alias="last_name"),
    Field("recipient_city", alias="city"),
    Field("recipient_state", alias="state"),
    Field("total_amount_of_payment_usdollars", MONEY, alias="total_payment"),
)
_SUMMARY_TYPES = {COST: MONEY, "beneficiary_average_risk_score": "double"}
_SUMMARY_FIELDS = (
    Field("npi", "bigint"),
    *(Field(name, _SUMMARY_TYPES.get(name, "bigint")) for name in CLUSTER_FEATURES),
)
_SUBMITTED_AT = Field("submitted_at", "timestamp", optional=True)

CLAIMS = Layout("claims", (Field("line_no", "bigint"), *_CLAIM_FIELDS))
NEW_CLAIMS = Layout("new_claims", (*CLAIMS.fields, _SUBMITTED_AT))
PAYMENTS = Layout(
    "payments",
    (
        Field("record_id", "bigint"),
        *_PAYMENT_FIELDS,
        Field("physician_profile_id", "bigint", optional=True),
        Field("date_of_payment", "date", optional=True),
    ),
)
NEW_PAYMENTS = Layout("new_payments", (*PAYMENTS.fields, _SUBMITTED_AT))
EXCLUSIONS = Layout(
    "exclusions",
    (
        Field("npi", "bigint"),
        Field("excltype"),
        Field("excldate", "date", optional=True),
        Field("firstname", alias="first_name", optional=True),
        Field("lastname", alias="last_name", optional=True),
        Field("city", optional=True),
        Field("state", optional=True),
    ),
)
PROVIDER_SUMMARY = Layout(
    "provider_summary",
    (*_SUMMARY_FIELDS, Field("specialty_description", optional=True)),
    keeps_other_columns=True,
)
NEW_SUMMARY = replace(PROVIDER_SUMMARY, name="new_summary")
PAYMENT_CHANGES = Layout(
    "payment_changes",
    (
        Field("change_id", "bigint"),
        Field("record_id", "bigint"),
        Field("change_type"),
        Field("changed_at", "timestamp"),
        *_PAYMENT_FIELDS,
    ),
)
EXCLUSION_UPDATES = Layout(
    "exclusion_updates",
    (
        Field("update_id", "bigint"),
        Field("npi", "bigint"),
        Field("update_type"),
        Field("effective_date", "date"),
        Field("excltype", optional=True),
        Field("published_at", "timestamp", optional=True),
    ),
)
CLAIM_AUDITS = Layout(
    "claim_audits",
    (Field("audit_id", "bigint"), Field("line_no", "bigint"), Field("outcome")),
)
CSV_RECORDS = Layout(
    "csv_records",
    (
        Field("record_no", "bigint"),
        Field("feed"),
        Field("file_name"),
        Field("header_text"),
        Field("record_text"),
    ),
)
BASE_YEAR_SOURCES = (CLAIMS, PAYMENTS, EXCLUSIONS)
NEW_YEAR_SOURCES = (NEW_CLAIMS, NEW_PAYMENTS)

# Required columns for each CSV feed, using the publisher's header names.
CLAIMS_CSV = Layout("claims", _CLAIM_FIELDS)
PAYMENTS_CSV = Layout(
    "payments",
    (
        Field("Physician_First_Name", alias="first_name"),
        Field("Physician_Last_Name", alias="last_name"),
        Field("Recipient_City", alias="city"),
        Field("Recipient_State", alias="state"),
        Field("Total_Amount_of_Payment_USDollars", MONEY, alias="total_payment"),
    ),
)
EXCLUSIONS_CSV = Layout(
    "exclusions",
    (Field("NPI", "bigint", alias="npi"), Field("EXCLTYPE", alias="excltype")),
)
SUMMARY_CSV = Layout("summary", _SUMMARY_FIELDS, keeps_other_columns=True)
CSV_FEEDS = (CLAIMS_CSV, PAYMENTS_CSV, EXCLUSIONS_CSV, SUMMARY_CSV)
