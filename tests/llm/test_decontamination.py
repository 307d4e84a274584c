"""The benchmark items here, and their corrupted copies, are made up for the tests."""

from __future__ import annotations

import random

from tallyhouse.llm.cgk import find_closest_passage
from tallyhouse.llm.decontamination import LeakSearch
from tallyhouse.llm.steps import Workspace
from tests.llm.corpus import BLANK_TEXTS, documents, generate_text, replace_random_words
from tests.support import values


def benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string").coalesce(1)


def reference_closest_match(pattern, words):
    row = [0] * (len(words) + 1)
    for pattern_word in pattern:
        prev_row, row = row, [row[0] + 1]
        for index, word in enumerate(words):
            row.append(
                min(
                    prev_row[index] + (word != pattern_word),
                    prev_row[index + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row), row.index(min(row))


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for index in sorted(rng.sample(range(len(words)), n_edits), reverse=True):
        words[index : index + 1] = rng.choice([[], ["xyz"], ["zyx", words[index]]])
    return " ".join(words)


def test_bit_parallel_edit_distance_matches_dynamic_programming():
    rng = random.Random(0)
    for _ in range(300):
        pattern, words = (
            rng.choices(range(3), k=rng.randint(min_length, 80))
            for min_length in (1, 0)
        )
        assert find_closest_passage(pattern, words) == reference_closest_match(
            pattern, words
        )


def test_meets_target_recall_without_false_positives(spark):
    rng = random.Random(1)
    items = [
        generate_text(rng, n_words)
        for n_words in (5, 8, 12, 13, 14, 20, 31, 40, 55, 64, 150)
    ]
    texts, expected = [], set()
    for doc_id in range(880):
        item_id = doc_id % len(items)
        edit_rate = [0, 0.1, 0.25, 0.25, 0.4][doc_id % 5]
        n_words = len(items[item_id].split())
        passage = apply_random_edits(rng, items[item_id], int(edit_rate * n_words))
        texts.append(
            f"{generate_text(rng, rng.randint(0, 20))} {passage} {generate_text(rng, rng.randint(0, 20))}"
        )
        edit_distance, end_word = reference_closest_match(
            items[item_id].split(), texts[-1].split()
        )
        if 4 * edit_distance <= n_words:
            expected.add((doc_id, item_id, n_words, edit_distance, end_word))
    detector = LeakSearch(block_bytes=1500)
    actual = values(
        detector.find(
            documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
        )
    )
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(actual) >= detector.recall * len(expected)
    assert {leak for leak in expected if leak[3] == 0} <= set(actual)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    rng = random.Random(2)
    item = "What is the réd colour of a ripe tomato?"
    chinese_item = "这个问题是为了测试而编造的"
    items = benchmark(
        spark,
        [
            (1, item),
            (1, item),
            (None, item),
            (2, chinese_item),
            (3, None),
            (4, ""),
            (5, "of a"),
        ],
    )
    contaminated_rows = [
        (1, "WHAT  is\nthe “RÉD” colour—of a ripe tomato"),
        (2, f"{generate_text(rng, 300_000)} {item} {item}"),
        (None, f"前言{chinese_item}。"),
    ]
    clean_rows = [
        (3, replace_random_words(rng, item, 5)),
        (4, "What is the réd colour"),
        (5, "of a ripe tomato?"),
    ]
    docs = documents(
        spark,
        [
            *contaminated_rows,
            contaminated_rows[0],
            *clean_rows,
            *[(6, text) for text in BLANK_TEXTS],
        ],
    )
    assert values(LeakSearch().find(docs, items), "doc_id", "item_id", "end_word") == [
        (None, 2, 15),
        (1, None, 9),
        (1, None, 9),
        (1, 1, 9),
        (1, 1, 9),
        (2, None, 300_009),
        (2, 1, 300_009),
    ]
    cleaned_docs = LeakSearch().clean(docs, items)
    assert cleaned_docs.columns == docs.columns and values(cleaned_docs, "doc_id") == [
        3,
        4,
        5,
        6,
        6,
        6,
    ]


def test_multi_block_clean_does_not_materialize_text(spark, monkeypatch):
    written_schemas = []
    original_keep = Workspace.keep
    monkeypatch.setattr(
        Workspace,
        "keep",
        lambda workspace, df: written_schemas.append(df.schema)
        or original_keep(workspace, df),
    )
    rng = random.Random(3)
    items = [generate_text(rng, 12) for _ in range(12)]
    contaminated_rows = [
        (doc_id or None, f"{generate_text(rng, 30)} {item}")
        for doc_id, item in enumerate(items)
    ]
    clean_rows = [
        (None, generate_text(rng, 30)),
        (1, None),
        *[(doc_id, generate_text(rng, 30)) for doc_id in range(2, 12)],
    ]
    docs = documents(
        spark,
        [
            *contaminated_rows,
            *[(None, text) for _, text in contaminated_rows],
            *clean_rows,
        ],
    )
    cleaned_docs = LeakSearch(block_bytes=400).clean(
        docs, benchmark(spark, enumerate(items))
    )
    assert (
        cleaned_docs.columns == docs.columns
        and values(cleaned_docs, "doc_id", "text") == clean_rows
    )
    assert len(written_schemas) > 1 and not any(
        "string" in schema.simpleString() for schema in written_schemas
    )


def test_empty_tables(spark):
    text = "one two three four five"
    assert not values(
        LeakSearch().find(documents(spark, []), benchmark(spark, [(1, text)]))
    )
    assert not values(
        LeakSearch().find(documents(spark, [(1, text)]), benchmark(spark, []))
    )
    assert not values(
        LeakSearch().find(documents(spark, [(1, None)]), benchmark(spark, [(1, text)]))
    )
