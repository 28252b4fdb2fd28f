"""reelsync: keep nested, search-ready document collections in sync with a
normalized film catalog, as Spark DataFrame jobs.

The catalog has three entity tables (``film_work``, ``person``, ``genre``) and
two many-to-many bridges (``person_film_work``, ``genre_film_work``). Five
change feeds, each with its own timestamp cursor, pick the rows that changed;
the jobs fold them into ``movies``, ``genres`` and ``persons`` documents,
validate them, upsert them by id into versioned collections, and derive term
tables and bulk-load exports.

Subpackages:

* ``functions``  column expressions (UUID cleanup, nesting helpers, JSON,
  cursor text, text analysis)
* ``sources``    readers for the catalog tables and the change-event files
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end batch jobs over a folder of source tables
* ``streaming``  Structured Streaming jobs driven by change-event files
"""

__version__ = "0.1.0"
