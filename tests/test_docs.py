"""Test that the documented query list stays in sync with the code."""

import re
from pathlib import Path

from stafflake.queries.index import all_queries


def test_every_query_is_documented():
    docs_path = Path(__file__).parent.with_name("docs") / "queries.md"
    documented_queries = re.findall(
        r"^\| `(\w+)` \|", docs_path.read_text(encoding="utf-8"), re.MULTILINE
    )
    assert documented_queries == list(all_queries())
