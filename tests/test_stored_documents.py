"""Strict-mapping checks on stored documents (bodies made up for the test)."""

from reelsync.plans.stored import strict_mapping_report

DOCS = [
    ("m1", "movies", '{"id": "m1", "title": "A", "actors": [{"id": "p", "name": "N"}]}'),
    ("m2", "movies", '{"id": "m2", "extra": 1, "actors": [{"id": "p", "name": "N", "age": 3}]}'),
    ("m3", "movies", '{"id": "m3", "genre": [{"id": "g"}, {"id": "h", "kind": "x"}]}'),
    ("m4", "movies", '{"id": "m4", "title": '),
    ("m5", "movies", None),
    ("g1", "genres", '{"id": "g1", "name": "Drama", "actors": []}'),
    ("p1", "persons", '{"id": "p1", "name": "Ann", "role": ["actor"], "film_ids": []}'),
]


def test_strict_mapping_report(spark):
    df = spark.createDataFrame(DOCS, "doc_id string, collection string, body string")
    got = {r["doc_id"]: (r["status"], list(r["undeclared"]))
           for r in strict_mapping_report(df).collect()}
    assert got == {
        "m1": ("ok", []),
        "m2": ("refused", ["actors.age", "extra"]),
        "m3": ("refused", ["genre.kind"]),
        "m4": ("unreadable", []),
        "m5": ("unreadable", []),
        "g1": ("refused", ["actors"]),
        "p1": ("ok", []),
    }
