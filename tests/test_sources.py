"""What is sent to Kafka and to databases, as plain values."""

from wareflow.sources import database


def test_ranges_hold_every_key_once(spark):
    rows = spark.createDataFrame([(k,) for k in [None, -5, 0, 1, 1, 1, 7, 9, 2**40]], "id long")
    for bounds in ([], [1], [0, 1, 9]):
        ranges = database.range_predicates("id", bounds)
        assert len(ranges) == len(bounds) + 2
        assert sum(rows.where(r).count() for r in ranges) == rows.count()
    assert database.range_predicates("id", [3, 8]) == ["id < 3", "id >= 3 AND id < 8", "id >= 8", "id IS NULL"]


def test_rows_are_appended_over_jdbc(monkeypatch):
    calls = {}

    class Writer:
        def mode(self, mode):
            calls["mode"] = mode
            return self

        def option(self, key, value):
            calls[key] = value
            return self

        def jdbc(self, url, table, properties):
            calls.update(url=url, table=table, properties=properties)

    class Rows:
        write = Writer()

    database.append_rows(Rows(), database.JdbcTable("jdbc:postgresql://db/x", "serving", {"user": "made-up"}))
    assert calls == {"mode": "append", "batchsize": 10_000, "url": "jdbc:postgresql://db/x", "table": "serving",
                     "properties": {"user": "made-up"}}
