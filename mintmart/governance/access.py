"""Row- and column-level security for the marts.

Spark has no built-in user model, and anyone who can read a mart's files can bypass a view. Each
role therefore gets its own copy of its authorized data, in a directory that storage permissions
can protect. Access is denied by default, including to new mart columns.

Pseudonyms are random tokens stored in a lookup table that no role may read. They are not derived
from a key, so there is no secret to leak through a query plan or anywhere else.
"""

import re
import secrets
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintmart.models.graph import Models
from mintmart.models.marts import CARD_ATTRIBUTES, MARTS
from mintmart.operators.compare import union_all
from mintmart.operators.lookup import Dimension
from mintmart.session import in_parallel
from mintmart.sources.warehouse import Warehouse

TOKENS = "_tokens"


@dataclass(frozen=True)
class Grant:
    """A role's access to one mart: row filters and clear, pseudonymized or date-truncated columns.

    A row must satisfy the SQL predicate `rows` and match each column's allowlist in `allowed`.
    """

    columns: tuple[str, ...]
    pseudonymized: tuple[str, ...] = ()
    rows: str = "true"
    as_days: tuple[str, ...] = ()
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict, hash=False)


Policy = Mapping[str, Mapping[str, Grant]]

_CARD_GRANT = Grant(("sku", *CARD_ATTRIBUTES), rows="sku IS NOT NULL")

POLICY: Policy = {
    # Demand by SKU, player and team, without customer data.
    "product": {
        "dim_card": _CARD_GRANT,
        "fct_orders": Grant(
            ("order_ts", "sku", "quantity", "unit_price", "order_total", "status"),
            rows="sku IS NOT NULL",
        ),
    },
    # Revenue and purchasing behaviour, with pseudonymized customers. Timestamps are truncated to
    # dates because an exact time would allow linking an order to the operations role's copy.
    "marketing": {
        "dim_card": _CARD_GRANT,
        "fct_orders": Grant(
            ("sku", "quantity", "unit_price", "order_total", "status"),
            pseudonymized=("order_id", "customer_id"),
            as_days=("order_ts",),
            rows="customer_id IS NOT NULL AND status IN ('CREATED', 'PAID', 'SHIPPED')",
        ),
    },
    # Manufacturing and orders awaiting shipment, without customer or financial data.
    "operations": {
        "dim_card": _CARD_GRANT,
        "fct_orders": Grant(
            ("order_id", "order_ts", "sku", "quantity", "status"),
            rows="status IN ('CREATED', 'PAID')",
        ),
        "fct_batch_performance": Grant(
            (
                "batch_id",
                "sku",
                "production_date",
                "quantity_produced",
                "defect_rate_estimate",
                "estimated_defects",
                "estimated_good_units",
            )
        ),
    },
}


def parse_policy(entitlements_df: DataFrame) -> Policy:
    """Parse a manually maintained table of role_name, mart, column_name, access, allowed_values.

    Only the exact values 'clear', 'pseudonym' and 'day' grant a column. Filters apply even to
    hidden columns, and an empty allowlist matches no rows. Unknown marts are ignored.
    """
    entries_by_role = defaultdict(lambda: defaultdict(list))
    for entry in entitlements_df.collect():
        entries_by_role[entry.role_name][entry.mart].append(entry)

    def build_grant(entries: list) -> Grant:
        def get_columns(access: str) -> tuple[str, ...]:
            return tuple(
                entry.column_name for entry in entries if entry.access == access
            )

        filters = (entry for entry in entries if entry.allowed_values is not None)
        allowed = {entry.column_name: tuple(entry.allowed_values) for entry in filters}
        return Grant(
            get_columns("clear"),
            get_columns("pseudonym"),
            as_days=get_columns("day"),
            allowed=allowed,
        )

    return {
        role: {
            mart: build_grant(entries)
            for mart, entries in marts.items()
            if mart in MARTS
        }
        for role, marts in entries_by_role.items()
    }


def apply_grant(mart_df: DataFrame, grant: Grant, token_store: Warehouse) -> DataFrame:
    """Apply a grant's row filters, column selection and masking to a mart.

    Rows where a filter evaluates to null are excluded. An allowlist on an unknown column excludes
    all rows.
    """
    df = mart_df.filter(grant.rows)
    for name, values in grant.allowed.items():
        value = F.col(name).cast("string") if name in mart_df.columns else F.lit(None)
        df = df.filter(value.isin(*values))
    granted_columns = (*grant.columns, *grant.pseudonymized, *grant.as_days)
    df = df.select(*(name for name in mart_df.columns if name in granted_columns))
    for name in df.columns:
        if name in grant.as_days:
            df = df.withColumn(name, F.col(name).cast("string").try_cast("date"))
        elif name in grant.pseudonymized:
            df = pseudonymized(df, name, token_store)
    return df


def pseudonymized(df: DataFrame, column: str, token_store: Warehouse) -> DataFrame:
    """Replace each value of `column` with its random token, first storing tokens for new values."""
    with token_store.update() as txn:
        new_values_df = df.select(column).dropna().distinct()
        if column in txn:
            new_values_df = new_values_df.join(txn.read(column), column, "left_anti")
        txn.append(
            column, new_values_df.withColumn("_token", _random_token(F.col(column)))
        )
    enriched_df = Dimension(token_store.read(column), [column]).enrich(df)
    return enriched_df.withColumn(column, F.col("_token")).drop("_token")


def _random_token(value: Column) -> Column:
    """Generate a cryptographically secure token. Spark's uuid() exposes its seed in the plan."""

    def generate_tokens(values: pa.Array) -> pa.Array:
        return pa.array(
            [secrets.token_hex(16) for _ in range(len(values))], pa.string()
        )

    return F.arrow_udf(generate_tokens, "string").asNondeterministic()(value)


def publish_role_views(models: Models, root: str, policy: Policy = POLICY) -> DataFrame:
    """Write each role's tables to <root>/<role>, and register them as views `<role>_<mart>`.

    Returns an access audit of the rows and columns served and withheld per role and mart.
    Pseudonyms are persisted in <root>/_tokens, so they are stable across runs. Each role has its
    own tokens, so they cannot be used to join data across roles.
    """
    if invalid_roles := [
        role for role in policy if not re.fullmatch(r"[a-z][a-z0-9_]*", role)
    ]:
        raise ValueError(f"{invalid_roles} can't name a folder and views")
    marts = {name: models[name] for name in MARTS}

    def publish_role(role: str) -> list[DataFrame]:
        token_store = Warehouse(models.spark, f"{root}/{TOKENS}/{role}")
        with Warehouse(models.spark, f"{root}/{role}").update() as txn:
            granted = {
                name: apply_grant(marts[name], g, token_store)
                for name, g in policy[role].items()
            }
            served = {
                name: txn.replace(name, df)
                for name, df in granted.items()
                if df.columns
            }
            for name in set(txn) - set(served):
                txn.drop(name)
        for name in marts:
            models.spark.catalog.dropTempView(f"{role}_{name}")
        for name, served_df in served.items():
            served_df.createTempView(f"{role}_{name}")
        return [
            _audit_access(
                role, name, mart_df, served.get(name), policy[role].get(name, Grant(()))
            )
            for name, mart_df in marts.items()
        ]

    return union_all(
        df
        for audits in in_parallel(models.spark, publish_role, policy)
        for df in audits
    )


def _audit_access(
    role: str, name: str, mart_df: DataFrame, served_df: DataFrame | None, grant: Grant
) -> DataFrame:
    """Build an audit row from the stored copy, so it reflects the role's actual access."""
    flags_df = mart_df.select(F.lit(False).alias("is_served"))
    if served_df is not None:
        flags_df = flags_df.unionByName(
            served_df.select(F.lit(True).alias("is_served"))
        )
    served_count = F.count_if("is_served")
    columns = [] if served_df is None else served_df.columns

    def format_names(names: Iterable[str]) -> Column:
        return F.lit(",".join(names))

    return flags_df.agg(
        F.lit(role).alias("role"),
        F.lit(name).alias("mart"),
        F.lit(None if served_df is None else f"{role}_{name}")
        .cast("string")
        .alias("view_name"),
        served_count.alias("rows_served"),
        (F.count_if(~F.col("is_served")) - served_count).alias("rows_withheld"),
        format_names(c for c in columns if c in grant.columns).alias("clear_columns"),
        format_names(c for c in columns if c in grant.as_days).alias("day_columns"),
        format_names(c for c in columns if c in grant.pseudonymized).alias(
            "pseudonymized_columns"
        ),
        format_names(c for c in mart_df.columns if c not in columns).alias(
            "withheld_columns"
        ),
    )
