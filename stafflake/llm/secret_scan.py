"""Detect credentials and use ownership counts to distinguish live secrets from examples.

Regex detectors find candidates. The scan emits a hash of each value, never the value itself, and
distinct repositories and owners are counted per hash across the corpus. A value shared by many
owners was copied from a tutorial or test; a high-entropy value with one owner is probably real.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stafflake.frames import materialize, spread
from stafflake.llm.batches import ddl_to_arrow_schema, rows_to_record_batch, slices
from stafflake.llm.corpus import select_texts
from stafflake.operators.skew import salted_join


@dataclass(frozen=True)
class Detector:
    """A regex whose ``value`` group captures candidate credentials, subject to a minimum length."""

    kind: str
    pattern: str
    least_length: int = 1


# Assignments to well-known names, cloud access key ids, and long hex strings.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        least_length=12,
    ),
    Detector("access", r"(?P<value>AKIA[A-Z0-9]+)", least_length=18),
    Detector("hex", r"(?P<value>[0-9a-f]{16,})"),
)
# Vendor-prefixed tokens, bearer tokens, passwords in URLs, and private key bodies.
ADDITIONAL_DETECTORS = (
    Detector(
        "vendor", r"\b(?P<value>(?:gh[pousr]_|xox[abprs]-|[rs]k_live_|AIza)[\w-]{20,})"
    ),
    Detector("bearer", r"\bBearer (?P<value>[\w.~+/=-]{20,})"),
    Detector("url", r"://[\w.%-]+:(?P<value>[\w.%!$*+=~-]{8,})@"),
    Detector(
        "key", r"PRIVATE KEY-----[\r\n]+(?P<value>[A-Za-z0-9+/][A-Za-z0-9+/=\r\n]{39,})"
    ),
)
DETECTORS = BASE_DETECTORS + ADDITIONAL_DETECTORS

# Substrings that indicate a placeholder rather than a working credential.
_PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|dummy|changeme|placeholder|your|xxxx|123456", re.I
)
_CANDIDATE_SCHEMA = (
    "doc_id long, owner string, repository string, kind string, start int, end int, "
    "value_start int, value_end int, secret_hash string, entropy double, is_plain boolean"
)


def scan_secrets(
    docs: DataFrame,
    owner: Column,
    repository: Column,
    detectors: Iterable[Detector] = DETECTORS,
    min_example_owners: int = 3,
    min_example_repositories: int = 10,
    min_entropy: float = 2.8,
) -> DataFrame:
    """Return every candidate credential with its ownership counts and a ``verdict``.

    Each row has the ``doc_id``, ``kind``, match span (``start``, ``end``), value span,
    ``secret_hash``, and the number of ``owners`` and ``repositories`` with that value. Spans are
    end-exclusive code point offsets. Matches are leftmost and do not overlap within a kind. The
    verdict is the first of these that applies:

    - ``example``: has at least ``min_example_owners`` owners, or has multiple owners and appears
      in at least ``min_example_repositories`` repositories;
    - ``shared``: has more than one owner;
    - ``weak``: all digits, a placeholder, or under ``min_entropy`` bits per character;
    - ``live``: high entropy with a single owner, in any number of repositories.

    All null owners count as one owner, and an owner's null repositories as one repository.
    Duplicate rows produce duplicate findings but do not affect ownership counts. Null texts, empty
    texts and empty tables produce no findings. Long texts are scanned in full, and other columns
    are ignored.
    """
    texts = select_texts(
        docs,
        owner.cast("string").alias("owner"),
        repository.cast("string").alias("repository"),
    )
    candidates = materialize(_find_candidates(texts, tuple(detectors)))
    secret_locations = candidates.select(
        "secret_hash", "owner", "repository"
    ).distinct()
    ownership_counts = (
        secret_locations.groupBy("secret_hash", "owner")
        .count()
        .groupBy("secret_hash")
        .agg(F.count("*").alias("owners"), F.sum("count").alias("repositories"))
    )
    owners = F.col("owners")
    repositories = F.col("repositories")
    is_widespread = (owners > 1) & (repositories >= min_example_repositories)
    verdict = (
        F.when((owners >= min_example_owners) | is_widespread, "example")
        .when(owners > 1, "shared")
        .when(F.col("is_plain") | (F.col("entropy") < min_entropy), "weak")
        .otherwise("live")
    )
    with_counts = salted_join(
        candidates, ownership_counts, ["secret_hash"], by=["doc_id", "start"]
    )
    return with_counts.withColumn("verdict", verdict).drop("is_plain")


def _find_candidates(texts: DataFrame, detectors: tuple[Detector, ...]) -> DataFrame:
    schema = ddl_to_arrow_schema(_CANDIDATE_SCHEMA)

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [
                row for detector in detectors for row in _find_matches(batch, detector)
            ]
            yield rows_to_record_batch(rows, schema)

    return spread(texts).mapInArrow(scan_partition, _CANDIDATE_SCHEMA)


def _find_matches(batch: pa.RecordBatch, detector: Detector) -> Iterator[tuple]:
    # Prefilter with Arrow: it rejects most texts much faster than ``re``, which provides the spans.
    matching_docs = batch.filter(
        pc.match_substring_regex(batch["text"], detector.pattern)
    )
    for doc in matching_docs.to_pylist():
        for match in re.finditer(detector.pattern, doc["text"], re.ASCII):
            value = match["value"]
            if len(value) >= detector.least_length:
                yield (
                    *(doc["doc_id"], doc["owner"], doc["repository"], detector.kind),
                    *match.span(),
                    *match.span("value"),
                    hashlib.sha256(value.encode()).hexdigest(),
                    _shannon_entropy(value),
                    value.isdigit() or _PLACEHOLDER_PATTERN.search(value) is not None,
                )


def _shannon_entropy(value: str) -> float:
    """Shannon entropy in bits per character."""
    probabilities = (count / len(value) for count in Counter(value).values())
    return -sum(p * math.log2(p) for p in probabilities)
