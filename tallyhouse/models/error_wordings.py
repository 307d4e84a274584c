"""Mine templates from free-text error messages and group the log by template.

The algorithm needs no pairwise comparisons and no list of known messages:

1. Mask numbers and quoted values, which already collapses most messages.
2. Split messages into clauses. A word is a variable if it is much less frequent at its position
   than the clause's other words are at theirs.
3. Drop clauses that rarely start a message. These are appended text, such as retry notes or
   fragments left by truncation. The remaining clauses identify the fault.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.error_log import OPEN_STATUS
from tallyhouse.sources.scratch import Scratch, materialize

WILDCARD = "<*>"

# A word is a variable if its clause's median word frequency is at least this multiple of its own.
VARIABLE_RARITY = 3

# A clause identifies a fault if at least this fraction of the messages containing it start with it.
PREFIX_SHARE = 0.05

_VALUE_PATTERN = r"""(?<!\w)'[^']*'(?!\w)|"[^"]*"|(?<!\w)-?\w*\d\w*"""
_CLAUSE_DELIMITER_PATTERN = r"\s*[;\r\n]\s*"
_REPEATED_WILDCARD_PATTERN = rf"{re.escape(WILDCARD)} (?={re.escape(WILDCARD)})"


def mine_templates(error_log: DataFrame) -> DataFrame:
    """Return the fault template (``wording``) for each distinct ``masked`` message."""
    with Scratch(error_log.sparkSession) as scratch:
        clause_array = F.array_distinct(
            F.array_remove(F.split("masked", _CLAUSE_DELIMITER_PATTERN), "")
        )
        clauses = scratch.keep(
            error_log.groupBy(_mask_values().alias("masked"))
            .agg(F.count("*").alias("n"))
            .select(
                "masked", "n", F.posexplode(clause_array).alias("clause_no", "clause")
            )
        )
        templated = scratch.keep(
            clauses.join(
                scratch.keep(_mine_clause_templates(clauses, scratch)), "clause"
            )
        )
        prefix_share = F.sum(
            F.when(F.col("clause_no") == 0, F.col("n")).otherwise(0)
        ) / F.sum("n")
        fault_flags = scratch.keep(
            templated.groupBy("wording").agg(
                (prefix_share >= PREFIX_SHARE).alias("is_fault")
            )
        )
        sorted_templates = F.sort_array(
            F.collect_list(F.struct("clause_no", "wording"))
        )["wording"]
        return materialize(
            templated.join(fault_flags, "wording")
            .filter(F.col("is_fault") | (F.col("clause_no") == 0))
            .groupBy("masked")
            .agg(
                F.array_join(F.array_distinct(sorted_templates), "; ").alias("wording")
            )
        )


def label_faults(error_log: DataFrame, templates: DataFrame) -> DataFrame:
    """Add each log entry's template as ``wording``, which is null for entries without a message."""
    return error_log.join(templates, _mask_values() == F.col("masked"), "left").drop(
        "masked"
    )


def group_faults(error_log: DataFrame) -> DataFrame:
    """Return one row per fault, with a ``group_id`` that is stable while its template is unchanged."""
    groups = (
        label_faults(error_log, mine_templates(error_log))
        .groupBy("wording")
        .agg(
            F.count("*").alias("n_errors"),
            F.count_if(F.col("status") == OPEN_STATUS).alias("n_open"),
            F.count_distinct("module_name").alias("n_modules"),
            F.min("error_date").alias("first_at"),
            F.max("error_date").alias("last_at"),
            F.min_by("error_msg", F.struct(F.length("error_msg"), "error_msg")).alias(
                "example"
            ),
        )
    )
    return groups.select(F.xxhash64("wording").alias("group_id"), "*")


def _mask_values() -> Column:
    return F.trim(F.regexp_replace("error_msg", _VALUE_PATTERN, WILDCARD))


def _mine_clause_templates(clauses: DataFrame, scratch: Scratch) -> DataFrame:
    """Mask the variable words in each distinct ``clause`` to produce its template (``wording``)."""
    position_keys = ["n_words", "word_no", "word"]
    words = F.split("clause", r"\s+")
    word_positions = scratch.keep(
        clauses.groupBy("clause")
        .agg(F.sum("n").alias("n"))
        .select(
            "clause",
            "n",
            F.size(words).alias("n_words"),
            F.posexplode(words).alias("word_no", "word"),
        )
    )
    frequencies = scratch.keep(
        word_positions.groupBy(*position_keys).agg(F.sum("n").alias("frequency"))
    )

    def mask_if_rare(word: Column) -> Column:
        is_rare = word["frequency"] * VARIABLE_RARITY <= F.col("typical")
        return F.when(is_rare, WILDCARD).otherwise(word["word"])

    template = F.array_join(F.transform("words", mask_if_rare), " ")
    return (
        word_positions.join(frequencies, position_keys)
        .groupBy("clause")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("word_no", "word", "frequency"))
            ).alias("words"),
            F.median("frequency").alias("typical"),
        )
        .select(
            "clause",
            F.regexp_replace(template, _REPEATED_WILDCARD_PATTERN, "").alias("wording"),
        )
    )
