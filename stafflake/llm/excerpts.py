"""Extract text excerpts by word position, handling skew from frequently requested documents."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stafflake.llm.batches import slices
from stafflake.llm.words import Tokenizer
from stafflake.operators.skew import SALT_COLUMN, HotKeys


def with_excerpts(
    requests: DataFrame,
    texts: DataFrame,
    prefix: str,
    hot_keys: HotKeys,
    salt_by: Sequence[str],
    postprocess: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
    schema: str | None = None,
) -> DataFrame:
    """Add the ``excerpt`` of ``doc_id`` for the word range ``[first, last)``, and its ``offset``.

    All five column names are prefixed with ``prefix``. Each text is sorted ahead of its requests,
    so it is sent to Python and tokenized once per task, rather than once per request as in a join.

    ``postprocess`` maps the results to batches with a different ``schema``. A separate
    ``mapInArrow`` would be equivalent, but would need a second Python worker per core.
    """
    id_col, first_col, last_col = (
        prefix + name for name in ("doc_id", "first", "last")
    )
    replicas = hot_keys.replicate(texts.withColumnRenamed("doc_id", id_col))
    combined = hot_keys.scatter(requests, salt_by).unionByName(
        replicas, allowMissingColumns=True
    )
    excerpt_cols = {f"{prefix}offset": F.lit(0), f"{prefix}excerpt": F.lit("")}
    out_schema = requests.withColumns(excerpt_cols).schema

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(keep_punctuation=True)
        text = ""
        words = None
        for batch in slices(batches):
            offsets, excerpts = [], []
            columns = (
                batch[name].to_pylist() for name in ("text", first_col, last_col)
            )
            for new_text, low, high in zip(*columns, strict=True):
                if new_text is not None:
                    text, words = new_text, None
                    continue
                words = words or tokenizer([text])
                high = min(high, len(words.starts))
                start, end = words.span(low, high) if low < high else (0, 0)
                offsets.append(start)
                excerpts.append(text[start:end])
            request_rows = batch.filter(batch["text"].is_null()).drop_columns(
                [SALT_COLUMN, "text"]
            )
            new_columns = [
                pa.array(offsets, pa.int32()),
                pa.array(excerpts, pa.string()),
            ]
            yield pa.record_batch(
                request_rows.columns + new_columns, names=out_schema.names
            )

    sort_keys = id_col, SALT_COLUMN, F.asc_nulls_last("text")
    sorted_df = combined.repartition(id_col, SALT_COLUMN).sortWithinPartitions(
        *sort_keys
    )
    return sorted_df.mapInArrow(
        lambda batches: postprocess(extract(batches)), schema or out_schema
    )
