"""JSON document round trip and tolerant loading."""

from stockroom.sources.documents import export_json, read_documents


def test_round_trip_keeps_nulls(spark, tmp_path, data_dir):
    ops = spark.read.parquet(f"{data_dir}/sf0.001/operations.parquet")
    out = str(tmp_path / "ops")
    export_json(ops, out)
    back, rejected = read_documents(spark, out, "operations")
    assert rejected.count() == 0
    assert {tuple(r) for r in back.collect()} == {tuple(r) for r in ops.collect()}


def test_missing_fields_and_bad_lines(spark, tmp_path):
    path = tmp_path / "warehouses.json"
    # Made-up documents for the test: one with a store id and no address, one broken line.
    path.write_text(
        '{"_id": "abc", "id": 1, "name": "Main Warehouse", "created_at": "2024-01-01T00:00:00"}\n'
        '{"id": 2, "name": "North", "short_code": "N1", "address": null}\n'
        'not json at all\n')
    rows, rejected = read_documents(spark, str(path), "warehouses")
    got = {r.id: (r.name, r.short_code, r.address) for r in rows.collect()}
    assert got == {1: ("Main Warehouse", None, None), 2: ("North", "N1", None)}
    assert "_id" not in rows.columns
    assert [r[0] for r in rejected.collect()] == ["not json at all"]
