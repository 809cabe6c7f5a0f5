"""Enforcement of tenant IP address and consent policies on incoming requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lower, try_variant_get, when

from beaconlake.functions.json_values import as_boolean, as_string
from beaconlake.functions.numbers import null_as_false
from beaconlake.functions.text import salted_hash
from beaconlake.operators.attribution import authorized_domains
from beaconlake.operators.joins import broadcast_if_small
from beaconlake.operators.ordering import with_window_columns
from beaconlake.operators.visitors import is_usable_id

# A tenant's ``default_behavior`` is interpreted as the visitor's initial consent state.
IMPLIED_CONSENT_MODE = "opt_in"


def with_site_tenant(
    df: DataFrame, registry: DataFrame, tenants: DataFrame
) -> DataFrame:
    """Set ``client_id`` to the owner of ``site_id``, or null if unauthorized or not configured."""
    owners = authorized_domains(registry).join(tenants, "client_id", "left_semi")
    site_owners = broadcast_if_small(owners.withColumnRenamed("domain", "site_id"))
    return df.drop("client_id").join(site_owners, "site_id", "left")


def apply_ip_policy(df: DataFrame, tenants: DataFrame) -> DataFrame:
    """Apply the tenant's IP policy to ``ip_address`` and record the action in ``ip_handling``.

    The action is ``dropped``, ``hashed`` or ``clear``. Without tenant settings the IP is dropped.
    """
    must_hash = (col("privacy_level") == "gdpr") | col("ip_collection.hash_required")
    required_handling = (
        when(~col("ip_collection.enabled"), "dropped")
        .when(must_hash, "hashed")
        .otherwise("clear")
    )
    policies = tenants.select(
        "client_id",
        required_handling.alias("ip_handling"),
        col("ip_collection.salt").alias("_salt"),
    )
    handling = col("ip_handling")
    address = col("ip_address")
    digest = salted_hash(address, col("_salt"))
    output_address = when(handling == "clear", address).when(
        handling == "hashed", digest
    )
    return (
        df.join(broadcast_if_small(policies), "client_id", "left")
        .fillna({"ip_handling": "dropped"})
        .withColumn("ip_address", output_address)
        .drop("_salt")
    )


def stated_consent() -> Column:
    """Parse a request's ``consent`` field (boolean, ``granted`` or ``denied``); null otherwise."""
    consent = try_variant_get("document", "$.consent", "variant")
    consent_str = as_string(consent)
    return when(
        consent_str.isin("granted", "denied"), consent_str == "granted"
    ).otherwise(as_boolean(consent))


def consent_decisions(
    requests: DataFrame,
    tenants: DataFrame,
    implied_consent_mode: str = IMPLIED_CONSENT_MODE,
) -> DataFrame:
    """Decide whether each request's events may be stored; add ``decision``, ``basis``, ``hipaa``.

    ``requests`` has ``request_id``, ``received_at``, ``client_id``, ``visitor_id`` and ``stated``,
    the request's explicit consent choice. That choice is forward-filled to the visitor's later
    requests for the same tenant. Without one, consent is implied only if the tenant's default
    behavior is ``implied_consent_mode``. If a tenant's ``consent.required`` is unset, it defaults
    to true for GDPR and HIPAA tenants.
    """
    privacy_level = lower("privacy_level")
    consent_required = coalesce("consent.required", privacy_level.isin("gdpr", "hipaa"))
    policies = tenants.select(
        "client_id",
        null_as_false(consent_required).alias("_required"),
        null_as_false(col("consent.default_behavior") == implied_consent_mode).alias(
            "_opted_in"
        ),
        null_as_false(privacy_level == "hipaa").alias("hipaa"),
    )
    with_prior_consent = with_window_columns(
        requests,
        ["client_id", "visitor_id"],
        ["received_at", "request_id"],
        preceding={"_earlier": when(is_usable_id(col("visitor_id")), col("stated"))},
    )
    latest_consent = coalesce("stated", "_earlier")
    basis = (
        when(isnull("_required"), "no_tenant")
        .when(~col("_required"), "not_required")
        .when(latest_consent, "granted")
        .when(~latest_consent, "denied")
        .when(col("_opted_in"), "opted_in_by_default")
        .otherwise("opted_out_by_default")
    )
    is_permitted = col("basis").isin("not_required", "granted", "opted_in_by_default")
    return (
        with_prior_consent.join(broadcast_if_small(policies), "client_id", "left")
        .withColumn("basis", basis)
        .withColumn("decision", when(is_permitted, "stored").otherwise("withheld"))
        .fillna({"hipaa": False})
        .select(*requests.columns, "decision", "basis", "hipaa")
    )


def hipaa_audit_records(decisions: DataFrame, tenants: DataFrame) -> DataFrame:
    """Return HIPAA tenants' consent decisions, with visitor id and IP address as salted hashes."""
    salts = tenants.select("client_id", col("ip_collection.salt").alias("_salt"))
    return (
        decisions.filter("hipaa")
        .join(broadcast_if_small(salts), "client_id")
        .withColumn("visitor_hash", salted_hash(col("visitor_id"), col("_salt")))
        .withColumn("address_hash", salted_hash(col("ip_address"), col("_salt")))
        .drop("visitor_id", "ip_address", "_salt")
    )
