import re
from pathlib import Path

from coldlake.query_index import QUERIES


def test_documented_queries_match_query_index():
    guide = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    documented_queries = re.findall(
        r"^\| `(\w+)` \| [^|]+ \| [^|]+ \|$", guide, re.MULTILINE
    )
    assert sorted(documented_queries) == sorted(QUERIES)
