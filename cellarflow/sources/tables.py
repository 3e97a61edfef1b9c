"""Readers for the input tables, stored as ``<name>.parquet`` in a single directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cellarflow.sources import schemas

# Stop words are collected to the driver as tokenizer configuration. No language has nearly this many.
MAX_STOP_WORDS = 50_000


class InputTables:
    """Lazily loads each input table with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def shop_lines(self) -> DataFrame:
        """The raw shop catalog export, one unparsed line per listing."""
        return self._read("shop_lines", schemas.SHOP_LINES)

    @cached_property
    def reviews(self) -> DataFrame:
        """The review catalog, which supplies the recommendation candidates."""
        return self._read("wine_reviews", schemas.REVIEWS)

    @cached_property
    def ratings(self) -> DataFrame:
        """User ratings of shop wines, each with the user's persona at rating time."""
        return self._read("wine_ratings", schemas.RATINGS)

    @cached_property
    def personas(self) -> DataFrame:
        """Each account's current preferences."""
        return self._read("personas", schemas.PERSONAS)

    @cached_property
    def rating_feed(self) -> DataFrame:
        """Incremental rating events, including duplicates from redelivery."""
        return self._read("rating_feed", schemas.RATING_FEED)

    @cached_property
    def review_changes(self) -> DataFrame:
        """Review change events (inserts, updates and deletes), including duplicates from redelivery."""
        return self._read("review_changes", schemas.REVIEW_CHANGES)

    @cached_property
    def stop_words(self) -> list[str]:
        """The stop words excluded from text features."""
        return collect_stop_words(self._read("stop_words", schemas.STOP_WORDS))

    def path(self, table_name: str) -> str:
        """Return the path of a table's Parquet file or directory."""
        return f"{self.folder}/{table_name}.parquet"

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table_name))


def collect_stop_words(df: DataFrame) -> list[str]:
    """Collect the first column as a sorted list of stop words, raising if it exceeds ``MAX_STOP_WORDS``."""
    rows = df.take(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"A stop list may hold at most {MAX_STOP_WORDS} words.")
    return sorted(row[0] for row in rows)
