"""Test source readers against Python's CSV and JSON modules. Malformed inputs are synthetic."""

import csv
import io
import json
import random
from collections import Counter
from datetime import datetime
from functools import partial
from urllib.error import HTTPError, URLError

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from stafflake.errors import InvalidExportError, InvalidFeedError
from stafflake.frames import create_small_df
from stafflake.plans.source_audits import feed_schema_drift
from stafflake.schemas import RESPONSES, TEXT, record
from stafflake.session import scoped_settings
from stafflake.sources import csv_exports, endpoints, json_feed, transports
from tests.support import row_multiset, executed_plan, values

HEADER = "id,nome,idade,cargo,data_de_admissao,area\n"


def parse_texts(spark, *texts):
    files_df = create_small_df(
        spark, [(text,) for text in texts], record(csv_text=TEXT)
    )
    return csv_exports.parse_csv_texts(files_df)


@pytest.fixture(params=["texts", "files"])
def read_texts(request, spark, tmp_path):
    def read_files(_spark, *texts):
        for index, text in enumerate(texts):
            (tmp_path / f"{index}.csv").write_bytes(text.encode())
        return csv_exports.read_csv(spark, str(tmp_path))

    return partial(parse_texts if request.param == "texts" else read_files, spark)


def as_landed(fields):
    padded = [*fields, *[""] * 6][:6]
    return tuple(
        None if field in csv_exports.NULL_TOKENS else field for field in padded
    )


def responses(spark, *bodies):
    rows = [
        (n, "page", datetime(2025, 9, 24), 200, body) for n, body in enumerate(bodies)
    ]
    return create_small_df(spark, rows, RESPONSES)


def test_random_fields_round_trip_through_csv(read_texts):
    rng = random.Random(5)
    tokens = [
        '"',
        ",",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\\",
        "#",
        "é",
        "NA",
        "x",
        "\0",
        "\x85",
    ]
    texts, expected = [], Counter()
    for _ in range(60):
        records = [
            [
                "".join(rng.choices(tokens, k=rng.randrange(4)))
                for _ in range(num_fields)
            ]
            for num_fields in rng.choices(range(2, 9), k=10)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting).writerows(records)
        texts.append(buffer.getvalue())
        expected.update(map(as_landed, records[1:]))
    assert row_multiset(read_texts(*texts)) == expected


def test_only_unquoted_blank_lines_are_skipped(read_texts):
    text = f'\N{BOM}\n  \n{HEADER}\n   \r\n""\n" "\n\t\n1,O"Neil\r\n2,a\rb'
    assert row_multiset(read_texts(text), "id", "nome") == Counter(
        [(None, None), (" ", None), ("\t", None), ("1", 'O"Neil'), ("2", "a\rb")]
    )


@pytest.mark.parametrize("multiline", [True, False])
def test_strict_read_allows_mixed_line_endings_but_requires_valid_headers(
    spark, tmp_path, multiline
):
    read = partial(csv_exports.read_csv, spark, str(tmp_path), multiline=multiline)
    (tmp_path / "a.csv").write_bytes(
        f"  \n{HEADER[:-1]}\r\n1,,,,,a\n2,,,,,b\n".encode()
    )
    (tmp_path / "b.csv").write_bytes(
        f'\N{BOM}{HEADER.upper()}3,,,,,c\r\n"  "\r\n ,,,,,'.encode()
    )
    assert (
        row_multiset(read(strict=True), "id", "area")
        == row_multiset(read(), "id", "area")
        == Counter([("1", "a"), ("2", "b"), ("3", "c"), ("  ", None), (" ", None)])
    )
    for text, error_pattern in (
        (HEADER.replace("nome", "name"), r"c\.csv"),
        ("", "empty file"),
    ):
        (tmp_path / "c.csv").write_text(text)
        with pytest.raises(InvalidExportError, match=error_pattern):
            read(strict=True)


def test_large_records_are_not_truncated(spark):
    name = 'a",\n' * 100_000
    escaped_name = name.replace('"', '""')
    assert (
        parse_texts(spark, f'{HEADER}1,"{escaped_name}"' + ",x" * 50_000).first().nome
        == name
    )


def test_csv_files_and_archive_return_same_records(spark, odd_dir, tmp_path):
    archive_path = f"{odd_dir}/employee_files.parquet"
    for file in pq.read_table(archive_path).to_pylist():
        (tmp_path / file["file_name"]).write_bytes(file["csv_text"].encode())
    csv_df = csv_exports.read_csv(spark, str(tmp_path))
    assert row_multiset(csv_df) == row_multiset(
        csv_exports.read_csv_archive(spark, archive_path)
    )


@pytest.mark.parametrize("strict", [False, True])
def test_only_files_with_quoted_line_breaks_are_read_unsplit(spark, tmp_path, strict):
    body = "".join(
        f'{employee_id},"Ana, ""A""",3" tall\r\n' for employee_id in range(5000)
    )
    texts = {
        "large file.csv": f"\ufeff\n{HEADER}{body}{HEADER}",
        "broken 100%.csv": f'{HEADER}1,5" tall,"two\nlines"\n',
        "cut.csv": f"{HEADER}2,Bia\r",
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        records_df = csv_exports.read_csv(spark, str(tmp_path), strict=strict)
        assert row_multiset(records_df.drop(csv_exports.OTHER_COLUMNS)) == row_multiset(
            parse_texts(spark, *texts.values())
        )
        max_partition_rows = max(
            row_multiset(records_df.selectExpr("spark_partition_id()")).values()
        )
    assert max_partition_rows < 1000


def test_reads_line_delimited_csv_and_json(spark, tmp_path):
    (tmp_path / "staff.csv").write_text(HEADER + "1,Ana\n2,NA\n")
    (tmp_path / "feed.json").write_text(
        '{"colaborador_id": 1}\n{"colaborador_id": 2}\n'
    )
    employees_df = csv_exports.read_csv(spark, f"{tmp_path}/staff.csv", multiline=False)
    events_df = json_feed.read_json_records(spark, f"{tmp_path}/feed.json", lines=True)
    assert row_multiset(employees_df, "id", "nome") == Counter(
        [("1", "Ana"), ("2", None)]
    )
    assert values(events_df, "colaborador_id") == [1, 2]


@pytest.mark.parametrize(
    "read",
    [
        csv_exports.read_csv,
        csv_exports.read_csv_archive,
        json_feed.read_json_records,
        json_feed.read_responses,
    ],
)
def test_missing_source_path_raises(spark, tmp_path, read):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read(spark, f"{tmp_path}/missing")


@pytest.mark.parametrize(
    "text",
    [
        '[{"colaborador_id": 1}, {"colab',
        "{}\n{}\n{}",
        "[{}][{},{}]",
        "[{}]<p>",
        '{"down": 1}',
        " ",
    ],
)
def test_json_file_must_be_single_array_of_objects(spark, tmp_path, text):
    (tmp_path / "bad.json").write_text(text)
    with pytest.raises(Exception, match=r"MALFORMED_RECORD.*bad\.json"):
        json_feed.read_json_records(spark, str(tmp_path)).count()


def test_json_reader_rejects_empty_files_and_multiple_values_per_line(spark, tmp_path):
    (tmp_path / "lines.json").write_text("{}\n{} {}\n")
    (tmp_path / "empty.json").touch()
    with pytest.raises(InvalidFeedError, match="empty file"):
        json_feed.read_json_records(spark, str(tmp_path))
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        json_feed.read_json_records(spark, str(tmp_path), lines=True).collect()


def test_response_body_is_validated_once_after_shuffle(spark, small_dir):
    responses_df = json_feed.read_responses(
        spark, f"{small_dir}/movement_responses.parquet"
    )
    post_shuffle, pre_shuffle = executed_plan(
        json_feed.decode_responses(responses_df)
    ).split("Exchange ")
    assert (post_shuffle.count("from_json("), pre_shuffle.count("from_json(")) == (2, 0)


def test_fetch_repartitions_single_partition_input(spark):
    fetched_df = endpoints.fetch(
        responses(spark, *["[]"] * 64).coalesce(1), transports.replay
    )
    assert len(row_multiset(fetched_df, F.spark_partition_id())) > 1


def reference_object_count(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        page = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return None
    is_object_array = isinstance(page, list) and all(
        isinstance(item, dict) for item in page
    )
    return len(page) if is_object_array else None


def test_count_objects_matches_reference_parser_on_fuzzed_json(spark):
    rng = random.Random(8)
    valid_body = '[{"colaborador_id": 10, "detalhes": {"cargo": "a\\"]"}}, {}, {"x": [1.5, null, true]}]'
    bodies = {
        valid_body,
        "[]",
        "[] ",
        "[],[]]",
        "[{'a': 1}]",
        '[{"a": NaN}]',
        "[[]]",
        '[""]',
        "null",
    }
    for _ in range(3000):
        start = rng.randrange(len(valid_body) + 1)
        stop = start + rng.choice([0, 0, 1, 2, 100])
        bodies.add(
            valid_body[:start]
            + rng.choice(["", *"[]{},:\"\\0 \n'x"])
            + valid_body[stop:]
        )
    counts_df = responses(spark, *bodies).select(
        "body_text", json_feed.count_objects(F.col("body_text"))
    )
    assert dict(counts_df.collect()) == {
        body: reference_object_count(body) for body in bodies
    }


def test_type_mismatch_does_not_drop_events(spark):
    body = '[{"colaborador_id": "x", "detalhes": [1]}, {"colaborador_id": 2, "detalhes": "y"}]'
    feed = json_feed.decode_feed(responses(spark, body))
    assert row_multiset(feed.events, "colaborador_id") == Counter([(None,), (2,)])
    feed.require_complete()


def test_schema_drift_reports_quoted_json_values_as_strings(spark):
    event = {
        "a": "1",
        "b": 1,
        "c": "{}",
        "d": "",
        "": False,
        "detalhes": {"cargo": {"z": 1}},
    }
    body = json.dumps([event, {"detalhes": '{"cargo": 1}'}]).replace(": 1,", ": 1e999,")
    assert sorted(row_multiset(feed_schema_drift(responses(spark, body)))) == [
        ("", "boolean", 1, False),
        ("a", "string", 1, False),
        ("b", "number", 1, False),
        ("c", "string", 1, False),
        ("d", "string", 1, False),
        ("detalhes", "object", 1, True),
        ("detalhes", "string", 1, True),
        ("detalhes.cargo", "object", 1, True),
    ]


def test_endpoints_are_fetched_eagerly_and_failures_raise_in_strict_mode(
    spark, tmp_path
):
    pages = [tmp_path / f"{index}.json" for index in range(4)]
    for index, page in enumerate(pages[:3]):
        page.write_text(json.dumps([{"colaborador_id": index}] * index))
    urls = [page.as_uri() for page in pages]
    transport = transports.HttpTransport(retries=0)

    lenient_df = endpoints.read_json_endpoint(
        spark, urls, transport=transport, strict=False
    )
    pages[2].write_text("[]")
    assert values(lenient_df, "colaborador_id") == [1, 2, 2]
    with pytest.raises(InvalidFeedError, match=r"3\.json.*no_answer"):
        endpoints.read_json_endpoint(spark, urls, transport=transport)


@pytest.mark.parametrize(
    ("failures", "answer", "calls"),
    [
        ([None, 503], (200, "[]"), 3),
        ([429], (200, "[]"), 2),
        ([404], (404, None), 1),
        ([500] * 5, (500, None), 3),
    ],
)
def test_only_transient_failures_are_retried(monkeypatch, failures, answer, calls):
    attempts = []

    def fake_urlopen(request, timeout):
        attempts.append((request.get_header("Accept"), timeout))
        if len(attempts) <= len(failures):
            code = failures[len(attempts) - 1]
            raise (
                HTTPError(request.full_url, code, "", {}, None)
                if code
                else URLError("silence")
            )
        return type("Response", (io.BytesIO,), {"status": 200})(b"[]")

    monkeypatch.setattr(transports, "urlopen", fake_urlopen)
    transport = transports.HttpTransport(
        5, retries=2, pause_seconds=0, headers={"Accept": "json"}
    )
    assert transport({"url": "https://feed.invalid/1"}) == answer
    assert attempts == [("json", 5)] * calls
