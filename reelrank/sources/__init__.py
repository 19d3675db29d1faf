"""Readers, schemas and ingestion jobs for the stored tables and raw text drops."""

from reelrank.sources.ingest import (
    Validated,
    ingest_movie_catalogue,
    ingest_rating_lines,
    ingest_viewer_demographics,
    parse_catalogue,
    validate_rating_lines,
    validate_viewers,
)
from reelrank.sources.tables import (
    read_movies_text,
    read_ratings_text,
    read_table,
    read_text_lines,
    read_users_text,
)
from reelrank.sources.workspace import ensure_checkpoint_dir, fresh_dir, shared_root

__all__ = [
    "Validated",
    "ensure_checkpoint_dir",
    "fresh_dir",
    "ingest_movie_catalogue",
    "ingest_rating_lines",
    "ingest_viewer_demographics",
    "parse_catalogue",
    "read_movies_text",
    "read_ratings_text",
    "read_table",
    "read_text_lines",
    "read_users_text",
    "shared_root",
    "validate_rating_lines",
    "validate_viewers",
]
