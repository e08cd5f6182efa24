"""Helpers for building small test corpora."""

import random

import pyarrow.parquet as pq

from stafflake.frames import create_small_df
from stafflake.schemas import INT, LONG, TEXT, record

DOCUMENTS = record(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG)
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "content",
        "digest",
        "kept",
        "keep_id",
        "score",
        "spans",
        "size",
        "start",
        "count",
    ),
    *(
        "fingerprint",
        "component_id",
        "anchors",
        "token_ids",
        "license",
        "owner",
        "_salt",
        "a.b",
    ),
)


def documents(spark, rows):
    """Build a documents DataFrame with conflicting columns from ``(doc_id, text[, source])`` rows."""
    padded_rows = [
        (row[0], row[1], None, row[2] if len(row) > 2 else None, None) for row in rows
    ]
    extra_columns = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return create_small_df(spark, padded_rows, DOCUMENTS).selectExpr(
        "*", *extra_columns
    )


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, record(doc_id=LONG, label=INT))


def random_words(seed, count):
    """Generate pseudo-random words with little overlap between seeds."""
    rng = random.Random(seed)
    syllables = ["ba", "ré", "ko", "mi", "tu", "sa", "ne", "lo", "ßi", "da", "vu", "xe"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def text_of(seed, count):
    return " ".join(random_words(seed, count))


def read_stored_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def uses_python_udf(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "Arrow"))
