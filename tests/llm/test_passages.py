"""Test chaining against quadratic dynamic programming, and passages against a full n-gram index."""

import random
import re
from collections import Counter, defaultdict

import pytest

from stafflake import session
from stafflake.llm import chaining, passages, queries, seeds, short_seeds
from stafflake.llm.chaining import Anchor
from tests.llm.support import documents, random_words, read_stored_rows
from tests.support import row_multiset, collect_stage_metrics

GAP_COST = 0.15


def gap(before, after):
    gap_lengths = after.start - before.end, after.source_start - before.source_end
    return GAP_COST * sum(gap_lengths) if min(gap_lengths) >= 0 else float("inf")


def levenshtein(source, target):
    row = list(range(len(target) + 1))
    for i, left in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, right in enumerate(target):
            row.append(
                min(prev_row[j] + (left != right), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def assert_sound_and_complete(texts, repeats):
    """Assert that every row is a true repeat and every exact 50-word repeat is covered by a row."""
    spans = defaultdict(list)
    for (
        doc_id,
        start,
        end,
        source_id,
        source_start,
        source_end,
        length,
        edits,
        *_,
    ) in repeats:
        passage_words = texts[doc_id][start:end].lower().split()
        source_words = texts[source_id][source_start:source_end].lower().split()
        assert source_id < doc_id and len(passage_words) == length >= 50 + edits
        assert (
            chaining.edit_distance(passage_words, source_words) <= edits <= 0.2 * length
        )
        spans[doc_id].append((start, end))
    first_doc_by_ngram = {}
    for doc_id in sorted(texts):
        matches = list(re.finditer(r"\S+", (texts[doc_id] or "").lower()))
        words = [match[0] for match in matches]
        for i in range(len(words) - 49):
            if (
                first_doc_by_ngram.setdefault(hash(tuple(words[i : i + 50])), doc_id)
                < doc_id
            ):
                start, end = matches[i].start(), matches[i + 49].end()
                assert any(low <= start and end <= high for low, high in spans[doc_id])


def test_first_chain_has_optimal_score():
    rng = random.Random(2)
    for _ in range(100):
        anchors = sorted(
            Anchor(rng.randrange(150), rng.randrange(150), rng.randint(1, 15))
            for _ in range(rng.randint(1, 40))
        )
        best_scores = []
        for anchor in anchors:
            gains = (
                score - gap(previous, anchor)
                for previous, score in zip(anchors, best_scores)
            )
            best_scores.append(anchor.length + max([0, *gains]))
        chains = chaining.chain_anchors(anchors, GAP_COST)
        score = sum(anchor.length for anchor in chains[0]) - sum(
            map(gap, chains[0], chains[0][1:])
        )
        assert score == pytest.approx(max(best_scores))
        assert sorted(anchor for chain in chains for anchor in chain) == anchors


def test_edit_distances_are_exact():
    rng = random.Random(3)
    for _ in range(300):
        source, target = (rng.choices("abc", k=rng.randrange(12)) for _ in range(2))
        assert chaining.edit_distance(source, target) == levenshtein(source, target)


def test_finds_and_removes_exact_and_near_duplicate_passages(spark):
    shared = random_words("shared", 200)
    shadowed = random_words("hidden", 50)
    common = random_words("common", 60)
    edited = (
        shared[:40]
        + ["new"]
        + shared[40:90]
        + ["other"]
        + shared[91:150]
        + shared[152:]
    )
    words_by_doc = {
        # Every seed of the shadowed passage occurs in an earlier document, but none has it in full.
        -2: shadowed[:45] + random_words(1, 30),
        -1: random_words(2, 30) + shadowed[5:],
        1: random_words(3, 40_000) + shared,
        2: random_words(4, 30) + edited + random_words(5, 30),
        3: random_words(6, 9) + shadowed,
        4: shadowed + random_words(7, 9),
        5: random_words(8, 60) + shared[:49] + random_words(9, 60),
        6: random_words(10, 30) * 5,
        7: ["ha"] * 300,
        8: ["ha"] * 70,
        **{n: random_words(n, n % 20) + ["x" * n] + common for n in range(100, 350)},
    }
    texts = {doc_id: " ".join(words) for doc_id, words in words_by_doc.items()} | {
        9: None,
        10: "",
    }
    docs_df = documents(spark, [*texts.items(), (2, texts[2]), (None, texts[2])])
    repeats_df = passages.find_passages(docs_df)
    repeats = repeats_df.collect()
    assert_sound_and_complete(texts, repeats)
    assert {row.doc_id for row in repeats} == {2, 4, 8, *range(101, 350)}
    assert [(row.words, row.edits) for row in repeats if row.doc_id == 2] == [(199, 4)]

    cleaned_df = passages.remove_passages(docs_df, repeats_df)
    assert cleaned_df.columns == docs_df.columns
    remaining_text = f"{' '.join(random_words(4, 30))}  {' '.join(random_words(5, 30))}"
    subset_df = cleaned_df.filter("doc_id IN (1, 2, 8, 9) OR doc_id IS NULL")
    assert row_multiset(subset_df, "doc_id", "text") == Counter(
        [
            (1, texts[1]),
            (2, remaining_text),
            (2, remaining_text),
            (8, ""),
            (9, None),
            (None, texts[2]),
        ]
    )


def test_long_single_word_run_is_removed_in_few_passages(spark):
    docs_df = documents(spark, [(1, "ha " * 60), (2, "so " + "ha " * 3000 + "there")])
    repeats_df = passages.find_passages(docs_df)
    assert repeats_df.count() <= 3000 / 25
    remaining_text = (
        passages.remove_passages(docs_df, repeats_df).filter("doc_id = 2").first().text
    )
    assert remaining_text.split() == ["so", "there"]


def test_covers_every_exact_repeat_in_spliced_documents(spark):
    rng = random.Random(5)
    corpus = [
        *(random_words(seed, 150) for seed in range(12)),
        ["a"] * 70,
        random_words(99, 7) * 12,
    ]
    for _ in range(400):
        spliced_words = []
        for source in rng.choices(corpus, k=rng.randint(1, 4)):
            fragment = source[rng.randrange(len(source)) :][: rng.randint(20, 120)]
            spliced_words += fragment + random_words(
                rng.random(), rng.choice([0, 1, 20])
            )
        corpus.append(spliced_words)
    rng.shuffle(corpus)
    texts = [" ".join(words) for words in corpus]
    covered_positions = defaultdict(set)
    for row in passages.find_passages(
        documents(spark, list(enumerate(texts)))
    ).collect():
        word_offset = texts[row.doc_id].count(" ", 0, row.start)
        covered_positions[row.doc_id].update(
            range(word_offset, word_offset + row.words)
        )
    first_doc_by_ngram = {}
    for doc_id, words in enumerate(corpus):
        for i in range(len(words) - 49):
            if first_doc_by_ngram.setdefault(tuple(words[i : i + 50]), doc_id) < doc_id:
                assert covered_positions[doc_id].issuperset(range(i, i + 50))


def apply_edits(words, positions, rng):
    """Return a copy of ``words`` with a synthetic substitution or insertion at each position."""
    edited = list(words)
    for i in sorted(positions, reverse=True):
        edited[i : i + rng.randint(0, 1)] = [f"edit{rng.random()}"]
    return edited


def generate_near_duplicate_passages():
    """Yield passages of 50 to 100 words, each paired with a copy edited up to the error rate."""
    rng = random.Random(7)
    for length, edits in [
        (50, 0),
        (55, 5),
        (60, 2),
        (60, 10),
        (65, 13),
        (100, 10),
        (100, 20),
    ]:
        for trial in range(20):
            words = random_words(rng.random(), length)
            evenly_spaced = [(i + 1) * length // (edits + 1) for i in range(edits)]
            positions = (
                rng.sample(range(4, length - 4), edits) if trial % 2 else evenly_spaced
            )
            yield words, apply_edits(words, positions, rng)
    for _ in range(20):
        words = random_words(rng.random(), 100)
        yield words, [word for i, word in enumerate(words) if i % 7 != 3]


def test_finds_near_duplicates_up_to_error_rate(spark):
    word_lists = (
        words for pair in generate_near_duplicate_passages() for words in pair
    )
    texts = {
        n: " ".join(
            random_words(f"before{n}", n % 40)
            + words
            + random_words(f"after{n}", n % 30)
        )
        for n, words in enumerate(word_lists)
    }
    repeats = passages.find_passages(documents(spark, list(texts.items()))).collect()
    assert_sound_and_complete(texts, repeats)
    matched_ids = {row.doc_id for row in repeats if row.source_doc_id == row.doc_id - 1}
    assert len(matched_ids) == len(texts) // 2


def test_finds_near_duplicates_when_earlier_documents_contain_fragments(spark):
    original = random_words("whole", 90)
    corpus, expected = [], set()
    for words, edited in [
        (original, [*original[:45], "changed", *original[46:]]),
        *generate_near_duplicate_passages(),
    ]:
        fragments = [
            copy[i : i + 45]
            for copy in (words, edited)
            for i in range(0, len(copy), 22)
        ]
        for fragment in fragments:
            corpus.append(fragment + [f"{len(corpus)}-{i}" for i in range(50)])
        corpus += [words, edited]
        expected.add((len(corpus) - 1, len(corpus) - 2))
    texts = {n: " ".join(words) for n, words in enumerate(corpus)}
    repeats = passages.find_passages(documents(spark, list(texts.items()))).collect()
    assert_sound_and_complete(texts, repeats)
    assert len(expected & {(row.doc_id, row.source_doc_id) for row in repeats}) == len(
        expected
    )
    assert (min(repeats).words, min(repeats).edits) == (90, 1)


def test_source_documents_emit_only_queryable_seed_pairs(spark, monkeypatch):
    def make_seeds_df(*rows):
        seed_type = "struct<position: int, seed: long, count: long>"
        return spark.createDataFrame(
            list(rows), f"doc_id long, seeds array<{seed_type}>"
        )

    def spy_with_partners(*args):
        captured_dfs.append(original_with_partners(*args))
        return captured_dfs[-1]

    captured_dfs = []
    original_with_partners = short_seeds._with_partners
    monkeypatch.setattr(short_seeds, "_with_partners", spy_with_partners)
    rare, frequent = (0, 7, 2), (50, 8, 90)
    query_df = make_seeds_df((2, [rare, frequent]))
    shared_df = query_df.union(
        make_seeds_df((1, [rare, frequent, *((n, n, 99) for n in range(51, 99))]))
    )
    matches_df = short_seeds.match_all_occurrences(
        query_df, shared_df, range(46, 114), range(27, 160)
    )
    assert row_multiset(
        matches_df, "doc_id", "position", "source", "source_position"
    ) == {(2, 0, 1, 0): 1}
    assert [(row.seed, row.partners) for row in captured_dfs[-1].collect()] == [
        (7, [8])
    ] * 2


def test_short_seeds_of_known_passages_are_not_materialized_as_rows(spark):
    def run_search():
        repeats_df = passages.find_passages(documents(spark, [(1, text), (2, text)]))
        assert row_multiset(repeats_df, "doc_id", "source_doc_id", "words") == {
            (2, 1, num_words): 1
        }

    num_words = 20_000
    text = " ".join(f"{i:030}" for i in range(num_words))
    assert (
        max(stage.outputRecords() for stage in collect_stage_metrics(spark, run_search))
        < num_words / 2
    )


def test_frequent_line_seeds_are_not_written_or_shuffled_individually(spark):
    def run_search():
        assert passages.find_passages(documents(spark, texts)).collect() == []

    line = [f"word{i}" for i in range(40)]
    num_docs = 200
    texts = [
        (n, " ".join(line + [f"{n}-{i}" for i in range(200)])) for n in range(num_docs)
    ]
    row_counts = (
        stage.shuffleWriteRecords() + stage.outputRecords()
        for stage in collect_stage_metrics(spark, run_search)
    )
    assert max(row_counts) < num_docs * len(line) / 4


def test_shared_header_and_footer_do_not_cause_quadratic_shuffle(spark):
    def run_search():
        assert passages.find_passages(documents(spark, texts)).collect() == []

    header = random_words("head", 6)
    footer = random_words("foot", 6)
    num_docs = 150
    texts = [
        (n, " ".join(header + [f"{n}-{i}" for i in range(60)] + footer))
        for n in range(num_docs)
    ]
    num_pairs = num_docs * (num_docs - 1) // 2
    assert (
        max(
            stage.shuffleWriteRecords()
            for stage in collect_stage_metrics(spark, run_search)
        )
        < num_pairs / 4
    )


def test_arrow_batch_size_is_bounded_for_long_texts(spark, monkeypatch):
    def slice_with_size_check(batches):
        for batch in batches:
            if batch.nbytes > 4 << 20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from original_slices([batch])

    original_slices = seeds.slices
    monkeypatch.setattr(seeds, "slices", slice_with_size_check)
    monkeypatch.setattr(seeds, "spread", lambda texts: texts)
    docs_df = spark.range(0, 100, 1, 1).selectExpr(
        "id AS doc_id", "repeat('x', 100000 + id) AS text"
    )
    assert passages.find_passages(docs_df).collect() == []


def test_search_cleans_up_only_its_own_intermediate_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "shared_folder", lambda _: str(tmp_path))
    other_run_dir = tmp_path / "stafflake" / "scratch-of-another-run"
    other_run_dir.mkdir(parents=True)
    text = " ".join(random_words("twice", 60))
    repeats_df = passages.find_passages(documents(spark, [(1, text), (2, text)]))
    assert other_run_dir.exists() and len(list(other_run_dir.parent.iterdir())) == 2
    assert row_multiset(repeats_df, "doc_id", "source_doc_id", "words") == {
        (2, 1, 60): 1
    }


def test_empty_input_returns_no_rows(spark):
    assert passages.find_passages(documents(spark, [])).collect() == []


def test_query_returns_repeats_and_their_sources(spark, small_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_stored_rows(small_dir, "documents")
    }
    occurrences = queries.repeated_passages(spark, small_dir).collect()
    repeats = [row for row in occurrences if not row.kept]
    assert_sound_and_complete(texts, repeats)
    assert (
        {row[:3] for row in occurrences if row.kept}
        == {row[3:6] for row in repeats}
        != set()
    )
