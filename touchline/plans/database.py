"""Transfer tables between the store and a relational database."""

from collections.abc import Iterable

from pyspark.sql import functions as F

from touchline.operators.form import format_form
from touchline.schemas import BASE_TABLES, TEAM_FORM, TEAM_STATS, TableSpec
from touchline.sources.jdbc import Database
from touchline.sources.store import Store


def import_tables(
    database: Database, store: Store, specs: Iterable[TableSpec] = BASE_TABLES
) -> None:
    """Overwrite store tables with the database tables of the same names."""
    for spec in specs:
        source_df = database.read(store.spark, spec.name)
        missing_columns = {
            column: F.lit(None)
            for column in spec.columns
            if column not in source_df.columns
        }
        store.table(spec).replace(source_df.withColumns(missing_columns))


def publish_derived(store: Store, database: Database) -> None:
    """Overwrite `team_stats_agg` and `team_form` in the database.

    Form is written as an array on PostgreSQL and as text elsewhere, where arrays may be unsupported.
    """
    form_df = store.read(TEAM_FORM)
    if not database.url.startswith("jdbc:postgresql:"):
        form_df = form_df.withColumn("last_5_form", format_form("last_5_form"))
    database.replace(store.read(TEAM_STATS), TEAM_STATS.name)
    database.replace(form_df, TEAM_FORM.name)
