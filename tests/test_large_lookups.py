"""The lookup keys of a large batch are shuffled instead of broadcast."""

from kinpath.storage.bucketed import BucketedTable
from kinpath.storage.scratch import materialize


def test_large_lookup_does_not_broadcast_keys(spark, tmp_path):
    keys_df = materialize(
        spark.range(150_000).selectExpr("id", "xxhash64(id) AS _place")
    )
    schema = keys_df.drop("_place").schema
    path = f"{tmp_path}/table"
    BucketedTable.write(
        keys_df.where("id < 100"), path, schema, ["id"], expected_bytes=20_000
    )
    matched_df = BucketedTable(spark, path, schema).lookup(keys_df, ["id"])
    assert sorted(row.id for row in matched_df.collect()) == list(range(100))
    assert "Broadcast" not in matched_df._jdf.queryExecution().executedPlan().toString()
