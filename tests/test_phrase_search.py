"""Phrases in documents made up for the tests, and the size of buckets."""

from catalog_fixture import C, FILMS, GENRES, uid, write_catalog
from reelsync.operators import store as stores
from reelsync.plans import phrases


def test_phrases_are_found_within_one_value(spark, tmp_path):
    film = FILMS[0]
    films = [(uid("f", 1), "War and Peace, war or peace", "Peace. War the Peace!", *film[3:]), (uid("f", 2), "Running wars", None, *film[3:])]
    people = [(uid("p", 1), "Ann Lee", C, C), (uid("p", 3), "Lee Ann Lee Ann", C, C)]
    src, target = write_catalog(spark, str(tmp_path / "src"), films=films, persons=people, genres=GENRES[:1]), str(tmp_path / "t")

    def found(*wanted):
        table = spark.createDataFrame([(phrase,) for phrase in wanted], "phrase string")
        return {tuple(r) for r in phrases.search_phrases(spark, src, table, target).collect()}

    # A stop word leaves a place that any word fills; full stops and commas leave none.
    assert found("War AND peace", "the war", "of", None, "war", "war") == {
        ("War AND peace", "movies", "title", uid("f", 1), 2), ("War AND peace", "movies", "description", uid("f", 1), 1),
        *((phrase, "movies", *rest) for phrase in ("war", "the war") for rest in (
            ("title", uid("f", 1), 2), ("description", uid("f", 1), 1), ("title", uid("f", 2), 1)))}
    # The actors Ann Lee and Lee Ann Lee Ann stand next to each other, but "lee lee" lies in none of the names.
    assert found("lee lee", "ann lee") == {
        *(("ann lee", "movies", field, uid("f", 1), 2) for field in ("actors_names", "actors.name")),
        *(("ann lee", "movies", field, uid("f", 1), 1) for field in ("writers_names", "writers.name")),
        ("ann lee", "persons", "name", uid("p", 1), 1), ("ann lee", "persons", "name", uid("p", 3), 1)}
    assert stores.CollectionStore(spark, f"{target}/indexes").version(phrases.INDEX) == 1
