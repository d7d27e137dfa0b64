from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import row_multiset
from touchline.operators.merge import apply_changes, get_changed_rows, to_signed_deltas
from touchline.schemas import TableSpec

ITEMS = TableSpec(
    "items",
    {"id": "int", "fixed": "int", "value": "int"},
    key=("id",),
    updatable=("value",),
)
VALUE = st.none() | st.integers(0, 2)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    stored=st.dictionaries(st.integers(0, 8), st.tuples(VALUE, VALUE)),
    incoming=st.lists(
        st.tuples(st.integers(3, 12), VALUE, VALUE), min_size=8, max_size=30
    ),
)
def test_set_based_upsert_matches_row_by_row_upsert(spark, stored, incoming):
    expected = dict(stored)
    for key, fixed, value in incoming:
        expected[key] = (expected.get(key, (fixed,))[0], value)

    target_df = spark.createDataFrame(
        [(key, *row) for key, row in stored.items()], ITEMS.ddl
    )
    source_df = spark.createDataFrame(
        [(*row, n) for n, row in enumerate(incoming)], f"{ITEMS.ddl}, n int"
    )
    changes_df = get_changed_rows(target_df, source_df, ITEMS, ["n"])
    additions = [
        (key, *row, 1) for key, row in expected.items() if stored.get(key) != row
    ]
    retractions = [
        (key, *row, -1) for key, row in stored.items() if expected[key] != row
    ]
    assert row_multiset(to_signed_deltas(changes_df, ITEMS)) == row_multiset(
        additions + retractions
    )
    assert row_multiset(
        apply_changes(target_df, changes_df, ITEMS.key)
    ) == row_multiset((k, *row) for k, row in expected.items())
