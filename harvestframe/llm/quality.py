"""Line-first quality rules.

Every line of a text is judged on its own: a line fails when it does not end like a sentence,
reads like a menu, is made of symbols or capitals, or is a stock phrase of web pages. Failed
lines are removed, and a document that loses too much of its text this way is rejected, as is
one that is too short or mostly repeats itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestframe.llm.common import WORDS

#: Characters counted as symbols.
SYMBOLS = "#*$%&|<>"

#: What a sentence may end with, closing quotes and brackets included.
LINE_END = re.compile(r"""[.!?…:;。！？]["'”’»)\]]*\s*$""")

#: Separators between the entries of a menu or a row of links.
MENU_MARKS = re.compile(r"[|»›•·]|\s[>/]\s")

#: Stock phrases of web pages, in lower case.
BOILERPLATE = re.compile(
    r"all rights reserved|licensed under|privacy policy|terms of (?:use|service)"
    r"|use(?:s)? cookies|cookie policy|enable javascript|sign up for our|subscribe to our"
    r"|share (?:this|on) |click here|lorem ipsum|read more\b|back to top")

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A document must keep at least this share of its words' characters.
MIN_KEPT_SHARE = 0.5

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, base_failed boolean, kept boolean")


def line_passes(line: str, words: list[str]) -> bool:
    """Whether a line with at least one word reads like running text."""
    n = len(words)
    if not LINE_END.search(line):
        return False
    if len(MENU_MARKS.findall(line)) * 6 > n:
        return False
    if sum(map(line.count, SYMBOLS)) * 5 > n:
        return False
    if line.count("!!") * 5 > n:
        return False
    if n > 3 and line.upper() == line and line.lower() != line:
        return False
    return not (n < 40 and BOILERPLATE.search(line.lower()))


def repeated_words(words: list[str]) -> int:
    """How many words lie in a window of three words that occurs at least twice."""
    n = len(words)
    if n < 4:
        return 0
    index = {w: i for i, w in enumerate(dict.fromkeys(words))}
    codes = np.fromiter(map(index.__getitem__, words), np.int64, n)
    pairs = codes[:-1] * len(index) + codes[1:]
    if len(index) > 1_000_000:
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, where, counts = np.unique(pairs[:-1] * len(index) + codes[2:],
                                 return_inverse=True, return_counts=True)
    twice = counts[where] > 1
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift:n - 2 + shift] |= twice
    return int(covered.sum())


def measure(text: str | None, min_kept_share: float = MIN_KEPT_SHARE) -> tuple:
    """The measures of one text, the verdict on it, and the text without its failed lines."""
    text = text or ""
    n_words = word_chars = dup_lines = kept_chars = 0
    words: list[str] = []
    seen: set[str] = set()
    good: list[str] = []
    for line in text.split("\n"):
        own = WORDS.findall(line)
        if not own:
            good.append(line)
            continue
        if line in seen:
            dup_lines += 1
        seen.add(line)
        chars = sum(map(len, own))
        word_chars += chars
        words += own
        if line_passes(line, own):
            kept_chars += chars
            good.append(line)
    n_words = len(words)
    repeats = repeated_words(words)
    failed = n_words < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * n_words
    kept = not failed and kept_chars >= min_kept_share * word_chars
    return (n_words, word_chars, sum(map(text.count, SYMBOLS)), dup_lines, repeats, failed, kept,
            "\n".join(good) if kept else None)


def measures(df: DataFrame, text: str = "text", min_kept_share: float = MIN_KEPT_SHARE,
             with_clean_text: bool = False) -> DataFrame:
    """``df`` with a struct column ``quality`` that holds the measures of each whole text.

    ``with_clean_text`` adds the text without its failed lines (null for rejected documents).

    A null text counts as empty. It and an empty text have no words and are rejected. Rows are
    judged one by one: repeated rows get equal results, an empty table stays empty, and other
    columns pass through, except that a column named ``quality`` is replaced.
    """
    schema = MEASURES + (", clean_text string" if with_clean_text else "")
    names = [part.split()[0] for part in schema.split(", ")]

    @F.pandas_udf(schema)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [measure(t, min_kept_share)[:len(names)] for t in texts]
            yield pd.DataFrame(rows, columns=names)

    # Marked so that a filter on the verdict doesn't judge each text once more.
    return df.withColumn("quality", judge.asNondeterministic()(F.col(text)))


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that pass, without their failed lines, in the columns of the input."""
    judged = measures(documents, with_clean_text=True).where("quality.kept")
    clean = F.col("quality.clean_text")
    return judged.withColumns({"text": clean, "n_chars": F.length(clean).cast("long")}) \
        .select(*documents.columns)
