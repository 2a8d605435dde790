"""Call notes as word features, with a dictionary of every word that occurs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.latest import current_contacts
from tabforge.operators.running import ranked
from tabforge.plans.client_history import CURRENT_SQL
from tabforge.session import work_path
from tabforge.sources.sinks import write_table
from tabforge.sources.tables import bank_contacts


def note_words(contacts: DataFrame) -> DataFrame:
    """``(contact_id, word, occurrences)`` of the current notes: lower-cased runs between white
    space of any kind that Unicode knows.

    Each note's words are sorted and counted within its row, so no task holds the words of many
    notes at once."""
    current = current_contacts(contacts.select("contact_id", "loaded_at", "call_notes"))
    words = F.filter(F.split(F.lower("call_notes"), r"(?U)\s+"), lambda w: w != "")
    # Where each distinct word begins among the sorted ones; its end is the next one's start.
    starts = F.filter(F.transform("words", lambda _, i: i),
                      lambda i: (i == 0) | (F.get("words", i) != F.get("words", i - 1)))
    counted = F.transform("starts", lambda start, k: F.struct(
        F.get("words", start).alias("word"),
        (F.coalesce(F.get("starts", k + 1), F.size("words")) - start).cast("long").alias("occurrences")))
    return (current.select("contact_id", F.sort_array(words).alias("words"))
            .select("contact_id", "words", starts.alias("starts"))
            .select("contact_id", F.inline(counted)))


def word_dictionary(words: DataFrame) -> DataFrame:
    """``(word, word_index, notes)``: all words, those of most notes first, however many there are."""
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("notes"))
    return ranked(counts, [], [F.col("notes").desc(), F.col("word")], "place").select(
        "word", (F.col("place") - 1).alias("word_index"), "notes")


def note_features_job(spark: SparkSession, tables_dir: str, dictionary: str | None = None) -> DataFrame:
    """One row per contact and word of its note; the dictionary is written to ``dictionary``."""
    words = write_table(note_words(bank_contacts(spark, tables_dir)), work_path(spark, "note_words"))
    entries = write_table(word_dictionary(words), dictionary or work_path(spark, "note_dictionary"))
    return words.join(entries, "word").select("contact_id", "word", "word_index", "notes", "occurrences")


# ---- reference SQL (DuckDB) ---------------------------------------------------------

NOTE_FEATURES_SQL = rf"""
WITH words AS (
  SELECT contact_id, word, count(*) AS occurrences FROM (
    SELECT contact_id, unnest(regexp_extract_all(lower(call_notes),
      '[^\s\x{{0B}}\x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]+'))
      AS word FROM ({CURRENT_SQL}) c) w GROUP BY ALL),
dictionary AS (
  SELECT word, row_number() OVER (ORDER BY count(*) DESC, word) - 1 AS word_index, count(*) AS notes
  FROM words GROUP BY word)
SELECT contact_id, word, word_index, notes, occurrences FROM words JOIN dictionary USING (word)
"""
