"""Compare packed seed matching with an in-memory index of all seed occurrences."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from stafflake.frames import materialize
from stafflake.llm import occurrences
from tests.support import row_multiset

MATCHES = "doc_id long, position int, is_sought boolean, count long, source long, source_position int"


@pytest.mark.parametrize("seed_type", [np.int32, np.int64])
def test_rare_and_hot_seeds_are_matched_to_first_occurrence(spark, seed_type):
    def extract_seeds(batches):
        for batch in batches:
            seeds, *other_columns = (column.to_numpy(False) for column in batch.columns)
            yield occurrences.Seeds(seeds.view(np.uint64), *other_columns)

    def to_arrow_table(matches):
        is_group_start = occurrences.flag_group_starts(matches.doc_id)
        if is_group_start.sum() > len(set(matches.doc_id)):
            raise ValueError("a document in several parts")
        return pa.table(matches._asdict()).drop_columns("seed")

    rng, size = np.random.default_rng(4), 24_000
    hashes = rng.integers(-(2**63), 2**63, 9000)
    columns = {
        "seed": hashes[rng.integers(0, len(hashes), size) * (rng.random(size) < 0.5)],
        "doc_id": rng.integers(-300, 300, size) << 40,
        "position": rng.permutation(size),
        "is_sought": rng.random(size) < 0.5,
    }
    occurrences_by_seed = defaultdict(list)
    expected = Counter()
    for seed, *occurrence in zip(*(column.tolist() for column in columns.values())):
        occurrences_by_seed[seed].append(occurrence)
    for group in occurrences_by_seed.values():
        source, source_position, _ = min(group)
        if any(is_sought and doc_id > source for doc_id, _, is_sought in group):
            expected.update(
                (*occurrence, len(group), source, source_position)
                for occurrence in group
            )

    seeds_df = spark.createDataFrame(pa.table(columns)).repartition(2)
    shared_seeds = occurrences.find_shared_seeds(
        seeds_df, extract_seeds, 3, materialize, seed_type
    )
    assert (
        row_multiset(
            occurrences.map_matches_by_document(
                shared_seeds, 3, to_arrow_table, MATCHES
            )
        )
        == expected
    )
