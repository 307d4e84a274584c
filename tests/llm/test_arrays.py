from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.arrays import argsort_hashes, chunk_slices, word_hashes
from tallyhouse.llm.hash_arrays import HashCounts, ShardedHashTable, Shard, shard_path
from tests.llm.corpus import split_words

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
words = st.lists(
    st.sampled_from(
        ["a", "A", "é", "É", "\0", "x" * 7, "x" * 30, " ", "\n", "\x1c", "\xa0"]
    )
)


@hypothesis_settings
@given(st.lists(st.none() | words.map("".join), max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = word_hashes(pa.array(["sliced off", *texts], pa.string())[1:])
    assert hashes.sizes.tolist() == [len(split_words(text)) for text in texts]
    all_words = [word for text in texts for word in split_words(text)]
    assert (
        len(set(zip(all_words, hashes.values)))
        == len(set(all_words))
        == len(set(hashes.values))
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_argsort_hashes_is_stable(values):
    hashes = np.array(values, np.uint64)
    assert argsort_hashes(hashes).tolist() == np.argsort(hashes, kind="stable").tolist()


def test_chunks_cover_every_row_once():
    texts = pa.array(["x" * 5000, None, "", "y" * 900, "z" * 900, "z"])
    chunks = chunk_slices(texts, 1000)
    assert len(chunks) > 2
    assert pa.concat_arrays([texts[chunk] for chunk in chunks]) == texts


def test_counts_round_trip_through_bundles_and_memory_mapped_shards(tmp_path):
    keys = np.random.default_rng(0).integers(0, 5000, 40_000) ** 4
    partial_counts = [
        HashCounts.summed([half], [np.full(len(half), 2**33)])
        for half in np.split(keys, 2)
    ]
    bundles = pa.concat_tables(
        partial.to_bundles(shard_bits=2) for partial in partial_counts
    )
    for shard_id in range(4):
        hashes, _, totals = HashCounts.from_bundles(
            bundles.filter(bundles["shard"].to_numpy() == shard_id), 1, 1
        )
        shard = Shard.build(hashes, totals, np.array([len(hashes)]), 2, np.uint32)
        shard.write(shard_path(f"file:{tmp_path}", shard_id))
    table = ShardedHashTable(str(tmp_path), 2, 1)
    unique_keys, counts = np.unique(keys, return_counts=True)
    assert table.summary == len(unique_keys)
    assert (table.look_up(unique_keys)[:, 0] == counts * 2**33).all()
    assert not table.look_up(unique_keys + 2).any()
