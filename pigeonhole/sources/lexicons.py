"""Stop-word and punctuation lists used for text cleaning."""

from __future__ import annotations

import string
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, left, lit, when

from pigeonhole.sources.storage import exists

STOP_WORDS = "stopwords"
PUNCTUATION = "punctuation"
# ASCII punctuation, except for the backslash.
ENGLISH_PUNCTUATION = string.punctuation.replace("\\", "")


def read_list(spark: SparkSession, list_name: str, path: str) -> DataFrame:
    """Read a UTF-8 text file as ``(list_name, line)`` rows."""
    if not exists(spark, path):
        raise FileNotFoundError(f"The {list_name} list {path} does not exist.")
    return spark.read.text(path).select(
        lit(list_name).alias("list_name"), col("value").alias("line")
    )


def write_list(lines: DataFrame, list_name: str, path: str) -> None:
    """Write one list of ``(list_name, line_no, line)`` rows as a single text file in the folder ``path``.

    Lines containing a line break or a byte-order mark are skipped because they wouldn't round-trip.
    """
    valid_lines = lines.where(
        (col("list_name") == list_name) & ~col("line").rlike(r"[\r\n\uFEFF]")
    )
    valid_lines.coalesce(1).sortWithinPartitions("line_no").select("line").write.mode(
        "overwrite"
    ).text(path)


def parse_list_entries(lines: DataFrame) -> DataFrame:
    """Parse non-empty lines into ``(list_name, entry)`` rows.

    Stop words are kept verbatim. For punctuation, only the first character of each line is used.
    """
    entry = when(col("list_name") == PUNCTUATION, left("line", lit(1))).otherwise(
        col("line")
    )
    return lines.where("line != ''").select("list_name", entry.alias("entry"))


@dataclass(frozen=True)
class Lexicon:
    """Distinct punctuation characters (``marks``) and stop words (``stop_words``, one ``word`` per row)."""

    marks: str
    stop_words: DataFrame

    @classmethod
    def from_lines(cls, lines: DataFrame) -> Lexicon:
        """Build a lexicon from ``(list_name, line)`` rows.

        Collecting the punctuation to the driver is safe because it is bounded by the size of the character set.
        """
        entries = parse_list_entries(lines).distinct()
        punctuation_rows = entries.where(col("list_name") == PUNCTUATION).collect()
        stop_words = entries.where(col("list_name") == STOP_WORDS).selectExpr(
            "entry AS word"
        )
        return cls("".join(sorted(row.entry for row in punctuation_rows)), stop_words)

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        stop_words_path: str | None = None,
        punctuation_path: str | None = None,
    ) -> Lexicon:
        """Load a lexicon from text files with one entry per line. Omitted lists default to :meth:`english`."""
        default = cls.english(spark)
        stop_word_lexicon = (
            cls.from_lines(read_list(spark, STOP_WORDS, stop_words_path))
            if stop_words_path
            else default
        )
        punctuation_lexicon = (
            cls.from_lines(read_list(spark, PUNCTUATION, punctuation_path))
            if punctuation_path
            else default
        )
        return cls(punctuation_lexicon.marks, stop_word_lexicon.stop_words)

    @classmethod
    def english(cls, spark: SparkSession) -> Lexicon:
        """Build a lexicon from ``ENGLISH_PUNCTUATION`` and Spark's default English stop words."""
        words = StopWordsRemover.loadDefaultStopWords("english")
        return cls(
            ENGLISH_PUNCTUATION, spark.createDataFrame(pa.table({"word": words}))
        )
