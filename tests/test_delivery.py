"""Documents are delivered in bounded batches, and refusals are reported once."""

from catalog_fixture import uid, write_catalog
from reelsync.plans import export


def test_refused_documents_are_reported(spark, tmp_path):
    refused_id = uid("f", 2)

    class RefusesOne:  # made up: stands for a server that refuses one document
        def __call__(self, collection, items):
            assert len(items) <= 2
            return [(i, 400, "refused") for i, _ in items if i == refused_id]

    src = write_catalog(spark, str(tmp_path / "src"))
    report = export.bulk_delivery_report(spark, src, RefusesOne, str(tmp_path / "t"), size=2).collect()
    assert [(r.collection, r.id, r.status, r.error) for r in report] == [("movies", refused_id, 400, "refused")]
