"""Identity resolution: group user keys whose profiles have shared a contact identifier."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    nullif,
)

from streamtables.functions.profile_fields import get_profile_field
from streamtables.operators.components import connected_components
from streamtables.operators.joins import lookup_join
from streamtables.operators.records import filter_complete_records
from streamtables.operators.slices import plan_slices
from streamtables.session import materialize


def user_groups(
    log: DataFrame, fields: Sequence[str] = ("Email", "Handle")
) -> DataFrame:
    """Return each user who ever had a profile, with their group's minimum key and size.

    Users are linked if any versions of their profiles share a non-empty value (case-insensitive)
    in one of `fields`. Each group is a connected component of the resulting graph.
    """
    profiles = filter_complete_records(log)
    members = connected_components(_build_edges(profiles, fields))
    group_sizes = members.groupBy("component").agg(count("*").alias("group_size"))
    linked_users = lookup_join(
        members, group_sizes, plan_slices(members, ["component"], ["node"]), "inner"
    )
    users = profiles.select("rec_key").distinct()
    return users.join(linked_users, col("rec_key") == col("node"), "left").select(
        "rec_key",
        coalesce("component", "rec_key").alias("group_key"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _build_edges(profiles: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Link users sharing a contact only to its minimum user key, so n users yield n - 1 edges."""

    def build_contact_key(field_name: str) -> Column:
        value = nullif(lower(get_profile_field(col("rec_value"), field_name)), lit(""))
        return concat(lit(f"{field_name}="), value)

    raw_contacts = profiles.select(
        col("rec_key").alias("b"),
        explode(array(*map(build_contact_key, fields))).alias("contact"),
    )
    contacts = materialize(raw_contacts.dropna().distinct(), "contacts")
    contact_stats = contacts.groupBy("contact").agg(
        F.min("b").alias("a"), count("*").alias("users")
    )
    shared_contacts = contact_stats.filter(col("users") > 1)
    edges = lookup_join(
        contacts, shared_contacts, plan_slices(contacts, ["contact"], ["b"]), "inner"
    )
    return edges.filter(col("a") != col("b"))
