"""Graph queries over accounts linked by shared contact details or by transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.graph.flow_rank import compute_flow_scores
from tallyhouse.graph.rings import find_rings
from tallyhouse.graph.shared_contacts import find_contact_groups
from tallyhouse.graph.trace import trace_funds
from tallyhouse.sources.inputs import read_table

_TRANSFERS_CTE = """
transfers AS (
    SELECT tran_from_account AS src, tran_to_account AS dst, tran_date FROM payments
    WHERE tran_status = 'S' AND tran_from_account <> tran_to_account)"""


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by a shared phone or email, which may receive each other's notifications."""
    return find_contact_groups(read_table(spark, data_dir, "accounts"))


LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE contacts AS (
    SELECT account_no, unnest(['phone:' || phone_no, 'email:' || nullif(translate(trim(email, ' '),
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')]) AS contact
    FROM accounts WHERE account_no IS NOT NULL),
reach(account_no, other) AS (
    SELECT account_no, account_no FROM contacts
    UNION
    SELECT reach.account_no, b.account_no
    FROM reach JOIN contacts a ON a.account_no = other JOIN contacts b ON b.contact = a.contact)
SELECT account_no, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY account_no"""


def funds_trace(
    spark: SparkSession, data_dir: str, source: int | None = None
) -> DataFrame:
    """Return the accounts that funds from ``source`` could have reached, with the earliest arrival time.

    ``source`` defaults to the account with the most outgoing transfers.
    """
    return trace_funds(read_table(spark, data_dir, "payments"), source)


FUNDS_TRACE_SQL = f"""
WITH RECURSIVE {_TRANSFERS_CTE},
origin AS (
    SELECT src FROM transfers WHERE tran_date IS NOT NULL
    GROUP BY src ORDER BY count(*) DESC, src LIMIT 1),
chains(account_no, source_account, ended_at) AS (
    SELECT dst, src, tran_date FROM transfers JOIN origin USING (src) WHERE tran_date IS NOT NULL
    UNION
    SELECT dst, source_account, tran_date
    FROM chains JOIN transfers ON src = account_no AND tran_date >= ended_at)
SELECT account_no, source_account, min(ended_at) AS reached_at
FROM chains WHERE account_no <> source_account GROUP BY ALL"""


def payment_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payment rings: strongly connected components in which funds can return to their source."""
    return find_rings(read_table(spark, data_dir, "payments"))


PAYMENT_RINGS_SQL = f"""
WITH RECURSIVE {_TRANSFERS_CTE},
links AS (SELECT DISTINCT src, dst FROM transfers WHERE dst IN (SELECT src FROM transfers)),
reach(src, dst) AS (
    SELECT * FROM links
    UNION
    SELECT reach.src, links.dst FROM reach JOIN links ON links.src = reach.dst),
mutual AS (SELECT src, dst FROM reach INTERSECT SELECT dst, src FROM reach)
SELECT src AS account_no, min(dst) AS ring_id, count(*) AS ring_size,
       CAST(sum(n) AS BIGINT) AS n_ring_payments
FROM mutual LEFT JOIN (SELECT src, dst, count(*) AS n FROM transfers GROUP BY ALL) USING (src, dst)
GROUP BY src"""


def account_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts by direct and indirect payment inflow to identify collection accounts."""
    return compute_flow_scores(read_table(spark, data_dir, "payments"))
