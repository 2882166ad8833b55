"""JSON landing folders and array unboxing."""

import json
import os
import tempfile
from seatwise.operators.nested import singleton_array_columns, unbox_singletons
from tests.conftest import rows


def test_unbox_singletons(spark):
    df = spark.createDataFrame([(["a"], ["x"], None), (None, ["y", "z"], ["q"]), (["b"], [], ["r"])],
                               "one array<string>, many array<string>, other array<string>")
    assert singleton_array_columns(df) == ["one", "other"]
    out = unbox_singletons(df)
    assert [r.one for r in out.collect()] == ["a", None, "b"]
    assert dict(out.dtypes)["many"] == "array<string>"
