"""Test bank name suggestions against a brute-force comparison of every spelling with every bank."""

from __future__ import annotations

from collections import Counter
from itertools import product
from random import Random
from string import ascii_uppercase
from uuid import uuid4

import pytest

from tallyhouse.operators import name_matching
from tallyhouse.operators.name_matching import candidates_by_deletion, suggest_banks
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.inputs import read_table
from tallyhouse.sources.scratch import Scratch
from tests.support import data_dir, make_dataframe, make_payment, values


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        previous, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (a != b)))
    return row[-1]


def normalise_name(name):
    return name.strip(" ").encode().upper().decode()


def brute_force_matches(payments, banks):
    known_banks = [
        (bank_id, name)
        for bank_id, name in values(banks, "bank_id", "bank_name")
        if name is not None
    ]
    counts = Counter(values(payments, "tran_to_bank"))
    matches = []
    for spelling in sorted(counts.keys() - {None, *(name for _, name in known_banks)}):
        normalised = normalise_name(spelling)
        candidates = [
            (distance, bank_id, name)
            for bank_id, name in known_banks
            if abs(len(normalise_name(name)) - len(normalised)) <= 2
            and (distance := reference_edit_distance(normalised, normalise_name(name)))
            <= 2
        ]
        distance, bank_id, name = min(candidates, default=(None, None, None))
        matches.append((spelling, counts[spelling], bank_id, name, distance))
    return matches


def test_suggestions_match_brute_force_on_sample_data(spark):
    payments, banks = (
        read_table(spark, data_dir("sf0.01"), name) for name in ("payments", "banks")
    )
    assert values(suggest_banks(payments, banks)) == brute_force_matches(
        payments, banks
    )


def test_random_edits_of_empty_short_and_long_names(spark):
    rng, alphabet = Random(3), "ABab éÉ𝔸"

    def apply_random_edits(name):
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(name))
            inserted = rng.choice(["", rng.choice(alphabet)])
            n_removed = rng.randint(0, 1)
            name = name[:position] + inserted + name[position + n_removed :]
        return name

    # Names and misspellings are randomly generated test data.
    names = [
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(34), 5, 5, 5, 39, 40, 41, 42, 60, 120]
    ]
    banks = make_dataframe(spark, "banks", list(enumerate([*names, *names[:9], None])))
    spellings = [apply_random_edits(name) for name in names for _ in range(15)] + [None]
    payments = make_dataframe(
        spark,
        "payments",
        [make_payment(n, tran_to_bank=name) for n, name in enumerate(spellings)],
    )
    expected = brute_force_matches(payments, banks)
    assert {row[-1] for row in expected} == {None, 0, 1, 2}
    assert values(suggest_banks(payments, banks)) == expected


def test_candidate_count_is_bounded_for_templated_names(spark):
    names = [
        f"{''.join(code)} DISTRICT BANK" for code in product(ascii_uppercase, repeat=3)
    ]
    Random(4).shuffle(names)

    def measure_candidates_per_spelling(n):
        known_banks = spark.createDataFrame(
            enumerate(names[:n]), "bank_id long, listed string"
        )
        spellings = spark.createDataFrame(zip(names[-n:]), "spelling string")
        return candidates_by_deletion(spellings, known_banks).count() / n

    # One matching code letter puts a name within edit distance 2, so a spelling has over 500 matches in 5,000 names.
    assert measure_candidates_per_spelling(5000) < min(
        500, 1.5 * measure_candidates_per_spelling(1000)
    )
    banks = make_dataframe(spark, "banks", list(enumerate(names[:200])))
    payments = make_dataframe(
        spark,
        "payments",
        [make_payment(n, tran_to_bank=name) for n, name in enumerate(names[-40:])],
    )
    assert values(suggest_banks(payments, banks)) == brute_force_matches(
        payments, banks
    )


def generate_random_names(n, length):
    """Random text made up for the test."""
    rng = Random(5)
    return ["".join(rng.choices(ascii_uppercase, k=length)) for _ in range(n)]


def measure_shuffle_rows(spark, action):
    """Run the action and return its result with the number of shuffle records its jobs wrote."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    tracked_stages = filter(tracker.getStageInfo, stages)
    return result, sum(
        status_store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in tracked_stages
    )


@pytest.mark.parametrize("length", [25, 48])
def test_join_keys_of_dissimilar_banks_are_not_shuffled(spark, length):
    names = generate_random_names(2000, length)
    banks = make_dataframe(spark, "banks", list(enumerate(names)))
    payments = make_dataframe(
        spark, "payments", [make_payment(n, tran_to_bank=names[n][n:]) for n in (1, 2)]
    )
    matches, n_shuffled = measure_shuffle_rows(
        spark, lambda: values(suggest_banks(payments, banks))
    )
    assert matches == sorted((names[n][n:], 1, n, names[n], n) for n in (1, 2))
    assert 0 < n_shuffled < 10 * len(names)


def test_partitions_scale_with_spellings_and_saturated_filter_drops_no_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(name_matching, "KEYS_PER_TASK", 500)
    monkeypatch.setattr(name_matching, "FILTER_ROWS", 64)
    names = generate_random_names(80, 12)
    banks = make_dataframe(spark, "banks", list(enumerate(names)))
    payments = make_dataframe(
        spark,
        "payments",
        [make_payment(n, tran_to_bank=name[n % 4 :]) for n, name in enumerate(names)],
    )
    spellings = payments.selectExpr("tran_to_bank spelling")
    known_banks = banks.selectExpr("bank_id", "bank_name listed")
    assert candidates_by_deletion(
        spellings, known_banks
    ).rdd.getNumPartitions() > 2 * get_shuffle_partitions(spark)
    assert values(suggest_banks(payments, banks)) == brute_force_matches(
        payments, banks
    )


def test_join_key_generation_uses_all_partitions_after_aggregation(spark, monkeypatch):
    materialised, original_keep = [], Scratch.keep
    monkeypatch.setattr(
        Scratch,
        "keep",
        lambda scratch, df: materialised.append(original_keep(scratch, df))
        or materialised[-1],
    )
    banks = make_dataframe(
        spark, "banks", list(enumerate(generate_random_names(200, 5)))
    )
    known_banks = (
        banks.selectExpr("bank_name listed", "bank_id")
        .groupBy("listed")
        .min()
        .toDF("listed", "bank_id")
    )
    candidates_by_deletion(
        banks.selectExpr("bank_name spelling").distinct(), known_banks
    )
    assert [len(keys_df.inputFiles()) for keys_df in materialised] == [
        get_shuffle_partitions(spark)
    ] * 2
