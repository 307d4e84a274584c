"""Connected components of accounts linked by shared phone numbers and email addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import ascii_lower, empty_to_null
from tallyhouse.graph.propagation import find_min_ancestors, with_group_id_and_size
from tallyhouse.sources.scratch import Scratch


def find_contact_groups(accounts: DataFrame) -> DataFrame:
    """Return the ``group_id`` and ``group_size`` of each account with a non-null ``account_no``.

    For each contact, accounts are linked only to the smallest account that shares it. This yields the
    same components as linking all pairs, and a placeholder phone number adds only one edge per account.
    """
    valid_accounts = accounts.filter(F.col("account_no").isNotNull())
    phone = F.concat(F.lit("phone:"), F.col("phone_no").cast("string"))
    email = F.concat(F.lit("email:"), empty_to_null(ascii_lower(F.trim("email"))))
    contacts = valid_accounts.select(
        "account_no", F.explode(F.array(phone, email)).alias("contact")
    ).dropna()
    hubs = (
        contacts.groupBy("contact")
        .agg(F.min("account_no").alias("hub"), F.count("*").alias("n_accounts"))
        .filter(F.col("n_accounts") > 1)
    )
    with Scratch(accounts.sparkSession) as scratch:
        edges = contacts.join(scratch.keep(hubs), "contact").filter(
            F.col("account_no") != F.col("hub")
        )
        bidirectional = F.stack(
            F.lit(2), "account_no", "hub", "hub", "account_no"
        ).alias("src", "dst")
        components = find_min_ancestors(
            scratch.keep(edges.select(bidirectional)), scratch, symmetric=True
        )
        members = valid_accounts.join(
            components, F.col("account_no") == F.col("node"), "left"
        ).select("account_no", F.coalesce("value", "account_no").alias("group"))
        return with_group_id_and_size(members, "group", "group_id", "group_size")
