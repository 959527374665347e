"""Tournament decklist analytics on Spark.

Turns stored decklist pages, exported decklist archives and organizer
spreadsheets into typed tables; ranks the most-played cards; expands,
collapses and exports decklists; picks qualifiers from standings; classifies
match results; and mints and checks player ids.

Every operator is a ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function built from Spark's own expressions, so one event and a whole
archive run through the same plan.  ``decklens.plans`` holds ready-made jobs
that read the tables from a folder and return a result DataFrame.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
