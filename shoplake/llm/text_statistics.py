"""Spark column expressions for the per-document counts and ratios used in text quality filtering."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.llm.corpus import WORD, let, split_words

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3


def text_counts(text: Column) -> Column:
    """Return a struct of counts for a non-null text. Runs in O(n log n) in the length of the text.

    - `n_words` and `word_chars`: the number of words and their total length in code points.
    - `n_symbols`, `n_exclamations`, `n_periods`, `n_capitals` and `n_digits`.
    - `n_lines` and `n_dup_lines`: lines containing a word, and how many of those duplicate an earlier line.
    - `n_repeat_words`: words covered by a repeated trigram, including its first occurrence.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    tokenized = F.struct(split_words(text).alias("words"), lines.alias("lines"))

    def compute_counts(parts: Column) -> Column:
        values = {
            "n_words": F.size(parts["words"]),
            "word_chars": F.length(F.array_join(parts["words"], "")),
            "n_symbols": _count_matches(text, f"[{SYMBOLS}]"),
            "n_exclamations": _count_matches(text, "!"),
            "n_periods": _count_matches(text, r"\."),
            "n_capitals": _count_matches(text, "[A-Z]"),
            "n_digits": _count_matches(text, "[0-9]"),
            "n_lines": F.size(parts["lines"]),
            "n_dup_lines": F.size(parts["lines"])
            - F.size(F.array_distinct(parts["lines"])),
            "n_repeat_words": _count_repeated_words(parts["words"]),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    return let(tokenized, compute_counts)


def text_features(counts: Column) -> dict[str, Column]:
    """Derive named features for quality rules from `text_counts`. Ratios with a zero denominator are 0."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    return {
        "words": counts["n_words"].cast("double"),
        "word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "exclamations_per_word": ratio("n_exclamations", "n_words"),
        "periods_per_word": ratio("n_periods", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
    }


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting by hash to make duplicates adjacent."""

    def hash_ngram(_: Column, start: Column) -> Column:
        ngram_words = (F.get(words, start + offset) for offset in range(REPEAT_WINDOW))
        return F.struct(F.xxhash64(*ngram_words).alias("hash"), start.alias("start"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, index - 1)
            next_ngram = F.get(sorted_ngrams, index + 1)
            return (ngram["hash"] == prev_ngram["hash"]) | (
                ngram["hash"] == next_ngram["hash"]
            )

        return F.filter(sorted_ngrams, is_duplicate)["start"]

    ngrams = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))),
        hash_ngram,
    )
    starts = let(F.sort_array(ngrams), find_duplicate_starts)
    covered_positions = F.transform(
        starts, lambda start: F.sequence(start, start + REPEAT_WINDOW - 1)
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))
