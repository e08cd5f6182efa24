"""Readers for the career event feed, whose pages are JSON arrays of objects."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from stafflake.errors import InvalidFeedError
from stafflake.frames import materialize, spread
from stafflake.schemas import MOVEMENT_SOURCE, RESPONSES
from stafflake.sources import text_files

OK = "ok"
NO_ANSWER = "no_answer"
HTTP_ERROR = "http_error"
MALFORMED = "malformed"

_MIN_ERROR_STATUS = 400
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class Feed:
    """A batch of career events and, if available, the source ``responses`` with their outcomes."""

    events: DataFrame
    responses: DataFrame | None = None

    @property
    def rejected(self) -> DataFrame | None:
        """Responses whose outcome is not ``ok``."""
        return (
            None
            if self.responses is None
            else self.responses.filter(F.col("outcome") != OK)
        )

    def require_complete(self) -> None:
        """Raise if any response was rejected."""
        failure = (
            None
            if self.rejected is None
            else self.rejected.select("url", "outcome").first()
        )
        if failure is not None:
            raise InvalidFeedError(
                f"{failure.url} gave no usable events: {failure.outcome}"
            )

    def require_every_page(self) -> None:
        """Raise if ``responses`` is empty or any page has no successful attempt."""
        if self.responses is None:
            return
        page_status_df = self.responses.groupBy("url").agg(
            F.bool_or(F.col("outcome") == OK).alias("served"),
            F.max("outcome").alias("outcome"),
        )
        page_status = page_status_df.orderBy("served", "url").first()
        if page_status is None:
            raise InvalidFeedError("the feed has no response")
        if not page_status.served:
            raise InvalidFeedError(
                f"{page_status.url} was never served: {page_status.outcome}"
            )


def read_json_records(
    spark: SparkSession,
    path: str,
    schema: StructType = MOVEMENT_SOURCE,
    lines: bool = False,
) -> DataFrame:
    """Read one row per object from files that each contain exactly one JSON array of objects.

    A missing path or an empty file fails immediately; malformed content fails at execution time.
    With ``lines=True``, each line is an object or an array of objects, and large files are split.
    """
    if lines:
        documents_df = text_files.read_lines(spark, path)
        text = F.col("text")
        body = F.when(text.rlike(r"\A\s*\["), text).otherwise(
            F.format_string("[%s]", text)
        )
    else:
        documents_df = text_files.read_whole_files(spark, path)
        body = text_files.strip_bom(F.col("text"))
        if text_files.count_empty_files(spark, path):
            raise InvalidFeedError(f"{path} has an empty file")
    error_message = F.format_string(
        "MALFORMED_RECORD: %s is not just JSON objects", "file_name"
    )
    validated_body = F.when(
        count_objects(body).isNull(), F.raise_error(error_message)
    ).otherwise(body)
    return documents_df.select(
        F.inline(F.from_json(validated_body, ArrayType(schema), _STRICT_JSON_OPTIONS))
    )


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of recorded feed responses. Fails if the path does not exist."""
    return spread(spark.read.schema(RESPONSES).parquet(path))


def count_objects(body: Column) -> Column:
    """Return the object count if ``body`` is exactly one JSON array of objects, otherwise null.

    Spark stops parsing after the first value and accepts a single object as an array. The body is
    therefore wrapped in an outer array that ends with a sentinel holding the body's hash: the
    sentinel is the second element only if the parser read exactly one array. Data fields are not
    decoded, so a type mismatch does not make a page malformed.
    """
    body_hash = F.xxhash64(body).cast("string")
    wrapped_body = F.concat(
        F.lit("["), body, F.lit(',[{"_seal":"'), body_hash, F.lit('"}]]')
    )
    parsed = F.from_json(
        wrapped_body, "array<array<struct<_seal: string>>>", _STRICT_JSON_OPTIONS
    )

    def count_if_valid(outer_array: Column) -> Column:
        items = F.get(outer_array, 0)
        sentinel = F.get(F.get(outer_array, 1), 0)
        has_only_objects = ~F.exists(items, lambda item: item.isNull())
        return F.when(
            (sentinel["_seal"] == body_hash) & has_only_objects, F.array_size(items)
        )

    # Bind the parsed value to a lambda variable so the optimizer doesn't reparse it for each use.
    return F.transform(F.array(parsed), count_if_valid)[0].cast("bigint")


def _event_count() -> Column:
    return F.when(
        F.col("status_code") < _MIN_ERROR_STATUS, count_objects(F.col("body_text"))
    )


def valid_body_or_null() -> Column:
    """Return the response body if it contains usable events, otherwise null.

    Unlike a filter, this expensive check is not pushed down into a scan with few splits.
    """
    return F.when(_event_count().isNotNull(), F.col("body_text"))


def classify_responses(responses_df: DataFrame) -> DataFrame:
    """Add each response's ``outcome``, and its ``event_count`` if the outcome is ``ok``."""
    status = F.col("status_code")
    outcome = (
        F.when(status.isNull(), NO_ANSWER)
        .when(status >= _MIN_ERROR_STATUS, HTTP_ERROR)
        .when(F.isnull("event_count"), MALFORMED)
        .otherwise(OK)
    )
    return responses_df.withColumn("event_count", _event_count()).withColumn(
        "outcome", outcome
    )


def decode_responses(
    responses_df: DataFrame, schema: StructType = MOVEMENT_SOURCE
) -> DataFrame:
    """Classify each response once and explode it to one row per object, or one row if it has none.

    Each object is parsed into the ``event`` struct, with its zero-based index in ``item_no``. Only
    rejected responses keep their body.
    """
    is_valid = F.col("outcome") == OK
    body = F.col("body_text")
    events = F.from_json(
        F.when(is_valid, body), ArrayType(schema), _STRICT_JSON_OPTIONS
    )
    classified_df = classify_responses(responses_df).withColumn(
        "bad_body", F.when(~is_valid, body)
    )
    passthrough_cols = [
        name.replace("body_text", "bad_body") for name in responses_df.columns
    ]
    exploded_df = classified_df.select(
        *passthrough_cols,
        "outcome",
        F.posexplode_outer(events).alias("item_no", "event"),
    )
    return exploded_df.withColumnRenamed("bad_body", "body_text")


def decode_feed(responses_df: DataFrame, schema: StructType = MOVEMENT_SOURCE) -> Feed:
    """Decode and materialize responses so events, validation and quarantine share one pass."""
    decoded_df = materialize(decode_responses(responses_df, schema))
    unique_responses_df = decoded_df.filter(F.coalesce("item_no", F.lit(0)) == 0).drop(
        "item_no", "event"
    )
    return Feed(
        decoded_df.filter(F.isnotnull("item_no")).select("event.*"), unique_responses_df
    )
