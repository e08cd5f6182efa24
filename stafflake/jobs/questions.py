"""Run SQL from untrusted clients, such as a chat assistant, against the published tables."""

import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stafflake.errors import QueryRejectedError
from stafflake.frames import create_empty_df, create_small_df
from stafflake.functions.numbers import count_or_zero
from stafflake.labels import FACT_TABLE
from stafflake.operators.aggregates import count_by_key
from stafflake.schemas import LONG, TEXT, record
from stafflake.session import cancelled_after
from stafflake.sinks.json_records import write_json_records

QueryParameters = Mapping[str, object] | Sequence[object]

# Settings copied from the caller's session because they affect query semantics or parallelism.
_INHERITED_SETTINGS = (
    "spark.sql.ansi.enabled",
    "spark.sql.session.timeZone",
    "spark.sql.shuffle.partitions",
)
# Valid queries could otherwise read any file, read environment variables or call JVM methods.
_DISABLED_SETTINGS = ("spark.sql.runSQLOnFiles", "spark.sql.variable.substitute")
_DISABLED_FUNCTIONS = ("reflect", "try_reflect", "java_method")

_FORBIDDEN_PLAN_NODES = {
    "View": "reads a view",
    "ScriptTransformation": "runs a script",
}
_NON_TABLE_LEAF_NODES = {
    "CTERelationRef",
    "LocalRelation",
    "OneRowRelation",
    "Range",
    "ResolvedInlineTable",
    "UnionLoopRef",
}

_RESULT_LINES_SCHEMA = record(value=TEXT, request_id=LONG)
_REJECTIONS_SCHEMA = record(request_id=LONG, message=TEXT)


def _summarize_error(error: Exception) -> str:
    text = str(error.java_exception) if isinstance(error, Py4JJavaError) else str(error)
    return text.strip().partition("\n")[0] or type(error).__name__


def _walk_plan(plan: JavaObject) -> Iterator[JavaObject]:
    """Yield every node of a logical plan, including its subqueries."""
    stack = [plan]
    while stack:
        node = stack.pop()
        yield node
        for subplans in (node.children(), node.subqueries()):
            stack.extend(subplans.apply(i) for i in range(subplans.size()))


class ReadOnlyQueryRunner:
    """Runs single read-only queries against an allowlist of tables, in an isolated session.

    Spark's parser validates the statement type, and the analyzed plan is checked for table access.
    A query whose result takes over ``time_limit`` seconds to write is cancelled and rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Collection[str] = (FACT_TABLE,),
        time_limit: float | None = None,
    ) -> None:
        self._time_limit = time_limit
        self._tables = {table.lower() for table in tables}
        self._session = spark.newSession()
        for key in _INHERITED_SETTINGS:
            self._session.conf.set(key, spark.conf.get(key))
        for key in _DISABLED_SETTINGS:
            self._session.conf.set(key, "false")
        state = self._session._jsparkSession.sessionState()
        self._parser = state.sqlParser()
        for name in _DISABLED_FUNCTIONS:
            state.functionRegistry().dropFunction(
                self._parser.parseFunctionIdentifier(name)
            )

    def query(self, sql: str, parameters: QueryParameters | None = None) -> DataFrame:
        """Plan a query, binding ``:name`` or ``?`` parameters, or raise ``QueryRejectedError``."""
        try:
            result_df = self._session.sql(self._single_query(sql), parameters)
        except PySparkException as error:
            raise QueryRejectedError(_summarize_error(error)) from error
        for node in _walk_plan(result_df._jdf.queryExecution().analyzed()):
            self._check(node)
        return result_df

    def answer(
        self, sql: str, path: str, parameters: QueryParameters | None = None
    ) -> None:
        """Write the full result to a directory as JSON Lines, or raise ``QueryRejectedError``."""
        with cancelled_after(self._session, self._time_limit) as timed_out:
            try:
                write_json_records(self.query(sql, parameters), path)
            except (PySparkException, Py4JJavaError) as error:
                timeout_message = f"the query ran for over {self._time_limit} seconds"
                raise QueryRejectedError(
                    timeout_message if timed_out.is_set() else _summarize_error(error)
                ) from error

    def _single_query(self, sql: str) -> str:
        """Validate that ``sql`` is one query and strip its trailing semicolon. Nothing is run."""
        self._parser.parsePlan(sql)
        # It parsed as one statement, so any semicolon outside literals and comments is trailing.
        semicolon_offsets = [match.start() for match in re.finditer(";", sql)]
        for offset in reversed([*semicolon_offsets, len(sql)]):
            candidate = sql[:offset] + sql[offset + 1 :]
            try:
                self._parser.parseQuery(candidate)
            except ParseException:
                continue
            return candidate
        raise QueryRejectedError("only a single read-only query is accepted")

    def _check(self, node: JavaObject) -> None:
        node_name = node.nodeName()
        if node_name in _FORBIDDEN_PLAN_NODES:
            raise QueryRejectedError(f"the query {_FORBIDDEN_PLAN_NODES[node_name]}")
        reads_data = (
            node.children().isEmpty() and node_name not in _NON_TABLE_LEAF_NODES
        )
        if reads_data and self._table_of(node) not in self._tables:
            raise QueryRejectedError(
                f"only {', '.join(sorted(self._tables))} can be read"
            )

    @staticmethod
    def _table_of(leaf: JavaObject) -> str | None:
        if leaf.nodeName() != "LogicalRelation" or leaf.catalogTable().isEmpty():
            return None
        table = leaf.catalogTable().get()
        return f"{table.database()}.{table.identifier().table()}"


def query(
    spark: SparkSession, sql: str, parameters: QueryParameters | None = None
) -> DataFrame:
    """Run one read-only query on the published fact; any other SQL raises ``QueryRejectedError``."""
    return ReadOnlyQueryRunner(spark).query(sql, parameters)


def run_query_requests(
    requests: DataFrame,
    path: str,
    parameters: QueryParameters | None = None,
    max_workers: int = 8,
    time_limit: float | None = 600,
) -> DataFrame:
    """Run each request's ``sql_text``, write to ``path/request_id=<id>``, and return the outcomes.

    Each query runs as a separate Spark job, up to ``max_workers`` concurrently, and a rejection
    does not affect the others. Executors write results directly to storage, where they are counted.
    The SQL is untrusted, so a query that exceeds ``time_limit`` seconds is cancelled and rejected.
    """
    spark = requests.sparkSession
    runner = ReadOnlyQueryRunner(spark, time_limit=time_limit)

    def get_result_path(request_id: int) -> str:
        return f"{path}/request_id={request_id}"

    def run_request(request: Row) -> tuple[int, str | None]:
        try:
            runner.answer(
                request.sql_text or "", get_result_path(request.request_id), parameters
            )
        except QueryRejectedError as error:
            return request.request_id, str(error)
        return request.request_id, None

    with ThreadPoolExecutor(max_workers) as pool:
        request_rows = requests.select("request_id", "sql_text").toLocalIterator()
        # Create one wrapper per request, since a shared wrapper would also share its job tags.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_request), row)
            for row in request_rows
        ]
    outcomes = [future.result() for future in futures]

    result_paths = [
        get_result_path(request_id)
        for request_id, message in outcomes
        if message is None
    ]
    reader = spark.read.schema(_RESULT_LINES_SCHEMA).option("basePath", path)
    result_lines = (
        reader.text(result_paths)
        if result_paths
        else create_empty_df(spark, _RESULT_LINES_SCHEMA)
    )
    outcomes_df = create_small_df(spark, outcomes, _REJECTIONS_SCHEMA)
    succeeded = F.isnull("message")
    return outcomes_df.join(
        count_by_key(result_lines, "request_id"), "request_id", "left"
    ).select(
        "request_id",
        F.when(succeeded, "answered").otherwise("refused").alias("outcome"),
        F.when(succeeded, count_or_zero("row_count")).alias("row_count"),
        "message",
    )
