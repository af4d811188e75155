"""Every query that has reference SQL beside it must return the same rows."""

import pytest

from trendline.plans import dashboard, refresh, regions, requests, search_log, searches
from tests.oracle import assert_same

MODULES = (dashboard, regions, requests, refresh, search_log, searches)
PAIRS = [
    (m.__name__.rsplit(".", 1)[-1], name[: -len("_SQL")].lower())
    for m in MODULES for name in dir(m) if name.endswith("_SQL") and isinstance(getattr(m, name), str)
]
BY_NAME = {m.__name__.rsplit(".", 1)[-1]: m for m in MODULES}


def test_every_reference_sql_has_a_query():
    for mod, query in PAIRS:
        assert callable(getattr(BY_NAME[mod], query)), query
    assert len(PAIRS) >= 30


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,query", PAIRS)
def test_query_matches_reference_sql(spark, data_dir, dataset, mod, query):
    module = BY_NAME[mod]
    tables_dir = f"{data_dir}/{dataset}"
    df = getattr(module, query)(spark, tables_dir)
    assert_same(df, tables_dir, getattr(module, query.upper() + "_SQL"))
