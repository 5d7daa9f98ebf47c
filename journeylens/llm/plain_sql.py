"""DuckDB reference queries that the tests use to validate the corpus results expressible in SQL."""

from importlib.resources import files


def _load_sql(name: str) -> str:
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


DEDUPLICATED_LINES_SQL = _load_sql("deduplicated_lines")
SIMILAR_DOCUMENTS_SQL = _load_sql("similar_documents")
SIMILAR_EMBEDDINGS_SQL = _load_sql("similar_embeddings")

# These cover only the output columns that do not depend on a model.
TEXT_COUNTS_SQL = _load_sql("text_counts")
URL_VERDICTS_SQL = _load_sql("url_rulings")
