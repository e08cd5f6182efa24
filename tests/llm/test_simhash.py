"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
import re
from collections import Counter

import pytest
import xxhash

from stafflake.frames import create_small_df
from stafflake.llm import queries, simhash
from stafflake.llm.simhash import SimHashConfig
from stafflake.schemas import LONG, record
from tests.llm.support import documents, read_stored_rows, text_of
from tests.support import row_multiset


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(1, len(words) - 2)) if words]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    components = {}
    for root_id in sorted(fingerprints):
        queue = [] if root_id in components else [root_id]
        components.setdefault(root_id, root_id)
        for doc_id in queue:
            for other_id in fingerprints.keys() - components.keys():
                if (
                    (fingerprints[doc_id] ^ fingerprints[other_id]) % 2**64
                ).bit_count() <= max_distance:
                    components[other_id] = root_id
                    queue.append(other_id)
    return components


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \x0b",
        "One",
        "a  B",
        "a b c d",
        "É\xa0é \x1cx\ty\rz",
        "x " * 9,
        text_of(1, 70_000),
    ],
    ids=lambda text: repr(text[:12]),
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash.simhash(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize(
    "settings", [SimHashConfig(tile_size=8), SimHashConfig(max_distance=6, segments=3)]
)
def test_grouping_handles_skewed_buckets_and_long_chains(spark, settings):
    rng, values = random.Random(3), []
    for bits in (range(64), range(64), range(14), range(26, 40), range(50, 64)):
        centre = current = rng.getrandbits(64)
        for _ in range(120):
            flip_mask = sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 7)))
            current ^= flip_mask
            values += [current, centre ^ flip_mask]
    values += values[:1] * 300
    fingerprints = dict(
        zip(rng.sample(range(-999, 9999), len(values)), (v - 2**63 for v in values))
    )
    fingerprints_df = create_small_df(
        spark, fingerprints.items(), record(doc_id=LONG, fingerprint=LONG)
    )
    groups_df = simhash.group_fingerprints(fingerprints_df, settings)
    expected = reference_components(fingerprints, settings.max_distance)
    assert row_multiset(groups_df, "doc_id", "component_id") == Counter(
        expected.items()
    )


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    text = text_of(1, 5000)
    expected = [(5, text), (3, None), (7, "other"), (None, text)]
    docs_df = documents(spark, [*expected, (5, text), (9, text + " end"), (4, " ")])
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert row_multiset(deduped_df, "doc_id", "text") == Counter(expected)


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []


def test_near_duplicates_query_matches_brute_force(spark, small_dir):
    fingerprints = {
        doc["doc_id"]: reference_simhash(doc["text"])
        for doc in read_stored_rows(small_dir, "documents")
    }
    expected = [
        (n, f"{fingerprints[n]:016x}", root_id)
        for n, root_id in reference_components(fingerprints, 3).items()
    ]
    assert row_multiset(queries.near_duplicates(spark, small_dir)) == Counter(expected)
