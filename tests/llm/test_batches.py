import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.batches import python_values

INTEGERS = st.integers(-(2**63), 2**63 - 1)
ROWS = st.tuples(
    st.tuples(st.booleans(), st.none() | INTEGERS),
    st.lists(INTEGERS, max_size=3),
    st.text("aé🙂\x00"),
)
KEY_TYPE = pa.struct({"unnamed": pa.bool_(), "id": pa.int64()})
ROW_TYPE = pa.struct(
    {"key": KEY_TYPE, "buckets": pa.list_(pa.int64()), "text": pa.string()}
)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(ROWS, max_size=6), st.integers(0, 3))
def test_python_values_round_trips_sliced_nested_arrays(rows, start):
    assert python_values(pa.array(rows, ROW_TYPE)[start:]) == rows[start:]
