"""Every query with reference SQL returns the same rows as that SQL run by DuckDB."""

import os

import pytest

from tallyframe.plans import companies, customers, investing, learning, patents, purchases, quote_ingest, staff, stocks, text
from tallyframe.plans.reference_sql import reference_sql, reference_sql_names
from tallyframe.streaming import jobs

from .compare import assert_same_rows, duck, duck_types

MODULES = [stocks, investing, patents, companies, staff, customers, purchases, text, quote_ingest, learning, jobs]
# Run from a landing folder prepared outside the library, so not covered here.
NOT_HERE = {"streaming_quote_drop_ingest"}


def query_function(name):
    for m in MODULES:
        f = getattr(m, f"{name}_query", None)
        if f is not None:
            return f
    raise KeyError(name)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", [n for n in reference_sql_names() if n not in NOT_HERE])
def test_matches_reference_sql(spark, name, dataset):
    root = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    df = query_function(name)(spark, root)
    cols, expected = duck(root, reference_sql(name))
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert [t for _, t in df.dtypes] == duck_types(root, reference_sql(name))
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, label=name)
