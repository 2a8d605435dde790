"""Line-first text cleaning.

Each line is judged on its own (punctuation, navigation, boilerplate, noise and
repetition rules) and failing lines are removed.  A document is then rejected
when more than half of its text was noise or nearly all of it was removed, when
it is too short, or when it mostly repeats itself.  Whole texts are read, whatever their length.

Null and empty texts have no words and are rejected.  Only the key and text
columns are read, so other columns never clash with the results.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
CLOSING = ".!?…:;\"'”»)]"
HARMLESS = ("boilerplate", "duplicate", "punctuation")
BOILERPLATE = re.compile(
    r"all rights reserved|licensed under|terms of (?:use|service)|privacy policy|cookie policy"
    r"|we use cookies|enable javascript|subscribe to our newsletter|powered by", re.IGNORECASE)

REPORT_TYPE = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
               "n_repeat_words long, lost_chars long, base_failed boolean, kept boolean, "
               "reason string, clean_text string")


@dataclass(frozen=True)
class LineRules:
    """Limits of the line and document rules; shares are between 0 and 1."""

    min_words: int = 10
    max_repeat_percent: int = 20
    repeat_window: int = 5
    max_symbols_per_word: float = 0.5
    max_separator_share: float = 0.2
    max_capital_share: float = 0.7
    min_distinct_share: float = 0.25
    short_line_words: int = 3
    max_noise_share: float = 0.5
    max_lost_share: float = 0.9


def line_fault(line: str, rules: LineRules) -> str | None:
    """Name of the first rule that a line with words fails, or None."""
    words = line.split()
    n = len(words)
    separators = sum(w in ("|", "»", ">", "•", "·") for w in words)
    if separators >= 2 and separators > rules.max_separator_share * n:
        return "navigation"
    if n >= 4 and sum(map(line.count, SYMBOLS)) > rules.max_symbols_per_word * n:
        return "symbols"
    if n >= 10 and len(set(words)) < rules.min_distinct_share * n:
        return "repetition"
    if n >= 4 and line.count("!") >= n / 2:
        return "shouting"
    letters = sum(map(str.isalpha, line))
    if n >= 4 and letters and sum(map(str.isupper, line)) > rules.max_capital_share * letters:
        return "shouting"
    if BOILERPLATE.search(line):
        return "boilerplate"
    if n <= rules.short_line_words and line.rstrip()[-1:] not in CLOSING:
        return "punctuation"
    return None


def repeated_words(words: list[bytes], width: int) -> int:
    """Words inside windows of ``width`` words that occur twice or more."""
    windows = list(zip(*(words[i:] for i in range(width))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = end = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + width - max(start, end)
            end = start + width
    return covered


def judge_text(text: str | None, rules: LineRules) -> tuple:
    """The report of one text, in the order of ``REPORT_TYPE``."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    n_words = len(words)
    word_chars = len(text) - sum(map(text.count, SPACES))
    repeats = repeated_words(words, rules.repeat_window)
    seen: set[str] = set()
    kept_lines, faults = [], Counter()
    duplicates = lost = 0
    for line in text.split("\n"):
        if not line.strip(SPACES):
            kept_lines.append(line)
            continue
        fault = "duplicate" if line in seen else line_fault(line, rules)
        duplicates += line in seen
        seen.add(line)
        if fault:
            size = len(line) - sum(map(line.count, SPACES))
            lost += size
            faults[fault] += size
        else:
            kept_lines.append(line)
    base_failed = n_words < rules.min_words or 100 * repeats > rules.max_repeat_percent * n_words
    reason = None
    if n_words < rules.min_words:
        reason = "short"
    elif base_failed:
        reason = "repetition"
    elif (lost > rules.max_lost_share * word_chars or lost - sum(faults[f] for f in HARMLESS)
          > rules.max_noise_share * word_chars):
        reason = faults.most_common(1)[0][0]
    return (n_words, word_chars, sum(map(text.count, SYMBOLS)), duplicates, repeats, lost,
            base_failed, reason is None, reason, "\n".join(kept_lines) if reason is None else None)


def report_column(text_col: str, rules: LineRules = LineRules()):
    """The report of a text column as one struct column."""
    names = [part.split()[0] for part in REPORT_TYPE.split(", ")]

    @F.pandas_udf(REPORT_TYPE)
    def judge(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge_text(t, rules) for t in texts], columns=names)

    return judge(F.col(text_col))


def quality_report(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   rules: LineRules = LineRules()) -> DataFrame:
    """One row per document: its measures, the verdict with its reason, and the cleaned text
    (null for rejected documents)."""
    return (docs.select(F.col(key), report_column(text, rules).alias("_report"))
            .select(key, "_report.*"))
