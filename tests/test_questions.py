"""Tests for accepting and rejecting ad hoc SQL. The malicious queries are synthetic test data."""

import json
from threading import Barrier

import pytest

from stafflake.errors import QueryRejectedError
from stafflake.frames import create_small_df
from stafflake.jobs import gold, questions
from stafflake.schemas import SQL_REQUESTS
from stafflake.sinks.json_records import write_json_records
from tests.support import values

ACCEPTED_QUERIES = {
    "SELECT * FROM {fact}": 2,
    "  select id from GOLD.FATO_COLABORADOR ;\n": 2,
    "/* drop; */ SELECT ';--' FROM {fact}; -- done; really": 2,
    "WITH staff AS (SELECT * FROM {fact}) SELECT id FROM staff ORDER BY id LIMIT 1": 1,
    "SELECT id FROM {fact} WHERE id > (SELECT min(id) FROM {fact})": 1,
    "SELECT area FROM {fact} EXCEPT SELECT area FROM {fact} WHERE id = 1": 0,
    "TABLE {fact}": 2,
    "VALUES (1), (2), (3)": 3,
    "SELECT * FROM VALUES (current_date()), (NULL)": 2,
    "SELECT explode(array(1, 2))": 2,
    "WITH RECURSIVE n(i) AS (SELECT 1 UNION ALL SELECT i + 1 FROM n WHERE i < 3) TABLE n": 3,
}
REJECTED_QUERIES = [
    *("", ";", "-- nothing", "Quem saiu?", "SELECT 1;;", "SELECT 1; SELECT 2"),
    "SELECT id; FROM {fact}",
    "SELECT 1) UNION (SELECT 2",
    "SELECT 1; /* a */ DROP TABLE {fact} /* b */",
    "DROP TABLE {fact}",
    "WITH copy AS (TABLE {fact}) INSERT INTO {fact} TABLE copy",
    "FROM {fact} INSERT OVERWRITE DIRECTORY '{folder}/leak' USING json SELECT *",
    "BEGIN DROP TABLE {fact}; END",
    "EXECUTE IMMEDIATE 'DROP TABLE {fact}'",
    *(
        "SET a.b = c",
        "USE gold",
        "CACHE TABLE {fact}",
        "EXPLAIN SELECT 1",
        "SHOW TABLES",
    ),
    "SELECT salario FROM {fact}",
    "SELECT * FROM private.salaries",
    "SELECT * FROM IDENTIFIER('private' || '.salaries')",
    "SELECT CASE WHEN id > 0 THEN (SELECT max(id) FROM private.salaries) END FROM {fact}",
    "SELECT * FROM global_temp.shared_notes",
    "SELECT * FROM session_notes",
    "SELECT * FROM parquet.`{folder}/salaries`",
    "SELECT reflect('java.lang.System', 'getProperty', 'user.home')",
    "SELECT JAVA_METHOD('java.lang.Math', 'abs', 1), try_reflect('java.lang.Math', 'abs', 1)",
    "SELECT TRANSFORM(id) USING 'cat' FROM {fact}",
]


def test_query_is_cancelled_on_timeout(spark, tmp_path):
    slow_query = "SELECT max(xxhash64(id)) FROM range(0, 1000000000000000, 1, 2)"
    with pytest.raises(QueryRejectedError, match="over 2 seconds"):
        questions.ReadOnlyQueryRunner(spark, time_limit=2).answer(
            slow_query, str(tmp_path)
        )
    assert spark.range(3).count() == 3


def test_concurrent_requests_can_be_cancelled_independently(
    spark, tmp_path, monkeypatch
):
    barrier, job_tags = Barrier(2, timeout=60), []

    def capture_tags_and_write(df, path):
        barrier.wait()
        job_tags.append(spark.sparkContext.getJobTags())
        barrier.wait()
        write_json_records(df, path)

    monkeypatch.setattr(questions, "write_json_records", capture_tags_and_write)
    requests_df = create_small_df(
        spark, [(request_id, None, "SELECT 1") for request_id in (1, 2)], SQL_REQUESTS
    )
    results_df = questions.run_query_requests(
        requests_df, str(tmp_path), time_limit=600
    )
    assert values(results_df, "row_count") == [1, 1]
    assert job_tags[0].isdisjoint(job_tags[1])
