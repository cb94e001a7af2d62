"""Test SimHash fingerprints and duplicate groups against a brute-force reference."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from moodwire.llm import queries, simhash
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    documents,
    make_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    add_extra_columns,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in itertools.combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= 3
    ]


def find_connected_components(fingerprints, pairs):
    components = {value: frozenset([value]) for value in fingerprints}
    for src, dst in pairs:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    values = [value for _, value in fingerprints]
    components = find_connected_components(values, find_near_duplicate_pairs(values))
    for doc_id, fingerprint in fingerprints:
        ids = (
            other_id
            for other_id, value in fingerprints
            if value in components[fingerprint] and other_id is not None
        )
        yield doc_id, fingerprint, min(ids, default=None)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_some_mask_excludes_all_flipped_bits_at_every_level(distance):
    fixed_mask = 0
    while (
        len(free_bits := [1 << bit for bit in range(64) if not fixed_mask >> bit & 1])
        > distance
    ):
        masks = simhash.build_covering_masks(fixed_mask, distance)
        assert all(mask & fixed_mask == fixed_mask != mask for mask in masks)
        for flipped in map(sum, itertools.combinations(free_bits, distance)):
            assert not all(mask & flipped for mask in masks)
        fixed_mask = min(masks, key=int.bit_count)


def test_near_duplicates_query_matches_brute_force(spark, corpus, texts):
    expected = [
        (i, f"{value:016x}", min_id)
        for i, value, min_id in reference_groups(texts.items())
    ]
    assert len(expected) > len({row[2] for row in expected})
    assert_rows_equal(queries.near_duplicates(spark, corpus), expected)


@pytest.mark.parametrize("bucket_size", [8, simhash.BUCKET_SIZE])
def test_oversized_buckets_preserve_connected_components(spark, bucket_size):
    rng = random.Random(0)

    def random_mask(count, bits=range(64)):
        return sum(1 << bit for bit in rng.sample(bits, count))

    centre = rng.getrandbits(64)
    cluster = {centre ^ random_mask(rng.randint(1, 6)) for _ in range(300)}
    high_bits_only = {
        random_mask(rng.randint(0, 12), range(40, 64)) for _ in range(300)
    }
    chain = itertools.accumulate(
        (random_mask(3 + (n % 20 == 0)) for n in range(100)), int.__xor__
    )
    fingerprints = {*cluster, *high_bits_only, *chain}
    fingerprints_df = make_df(
        spark,
        [[to_signed_int64(value)] for value in fingerprints],
        "fingerprint bigint",
    )
    edge_rows = simhash.find_duplicate_edges(fingerprints_df, 3, bucket_size).collect()
    edges = [(src % 2**64, dst % 2**64) for src, dst in edge_rows]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )


def test_groups_edge_case_rows_and_keeps_one_per_group(spark):
    long_text = generate_text(7, 3_000)
    rows = [
        *make_edge_case_rows(),
        (None, generate_text(2)),
        (None, generate_text(2)),
        (50, generate_text(3)),
        (50, generate_text(4)),
    ]
    rows += [(None, long_text), *((100 + n, f"{long_text} {n % 9}") for n in range(30))]
    docs_df = add_extra_columns(
        documents(spark, rows), "fingerprint", "keeper", "row", "_row", "_copy"
    )
    expected = list(reference_groups(rows))
    assert_rows_equal(
        simhash.find_duplicate_groups(docs_df),
        [(i, to_signed_int64(value), c) for i, value, c in expected],
    )

    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    canonical_rows = {
        row for row, (doc_id, _, min_id) in zip(rows, expected) if doc_id == min_id
    }
    assert_rows_equal(deduped_df.select("doc_id", "text"), canonical_rows)


def test_deduplication_shuffles_texts_once(spark, tiny_limits):
    deduped_df = simhash.drop_near_duplicates(
        documents(spark, [(n, "copy") for n in range(9)])
    )
    assert "Exchange" not in get_physical_plan(deduped_df).partition("SortMergeJoin")[0]
    assert_rows_equal(deduped_df.select("doc_id"), [(0,)])


def test_skewed_rows_are_salted_and_deduplicated(spark, tiny_limits):
    rows = [
        *[(None, "no id")] * 40,
        *[(1, "stays")] * 40,
        *[(2, "stays")] * 40,
        (3, generate_text(3)),
    ]
    docs_df = add_extra_columns(documents(spark, rows), "_salt", "_salts")
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert re.search(r"SortMergeJoin \[[^]]*_salt_", get_physical_plan(deduped_df))
    assert re.search(r"WindowGroupLimit .*Partial", get_physical_plan(deduped_df))
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df, docs_df.filter("doc_id IS DISTINCT FROM 2").distinct().collect()
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_duplicate_groups(documents(spark, [])).isEmpty()
