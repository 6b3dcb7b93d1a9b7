"""Rule-based quality filtering: remove non-prose lines, then reject documents that lose too much text.

Runs as a single projection of built-in functions, with no shuffle and no Python on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.columns import (
    WORD_PATTERN,
    let,
    null_to_empty,
    stash_columns,
    restore_columns,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
WHITE_SPACE = " \t\n\x0b\x0c\r"

# Common phrases in legal footers and consent banners, and common navigation menu labels.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
MENU_LABELS = (
    "back to top",
    "home",
    "log in",
    "menu",
    "next",
    "previous",
    "read more",
    "share",
    "sign in",
    "sign up",
)

_MENU_SEPARATOR_PATTERN = r" [|>»·] "
_SENTENCE_PUNCTUATION_PATTERN = r"[.!?:;…。！？؟।]"
_NOISE_PATTERN = r"[#*$%&|<>!?]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for line-level and document-level quality filters."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_percent: int = 50
    max_noise_per_char: float = 0.1
    max_menu_entry_chars: int = 30
    max_boilerplate_chars: int = 200
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    menu_labels: tuple[str, ...] = MENU_LABELS

    def failure(self, line: Column) -> Column:
        """Return the first failed rule (navigation, boilerplate or punctuation), or null for a valid or blank line."""
        n_chars = F.length(line)
        normalized = F.lower(F.trim(line))
        phrases = F.lit(list(self.boilerplate_phrases)).cast("array<string>")
        is_short = n_chars <= self.max_boilerplate_chars
        is_menu = let(
            F.regexp_count(line, F.lit(_MENU_SEPARATOR_PATTERN)),
            lambda n_separators: (n_separators >= 2)
            & (n_chars <= (n_separators + 1) * self.max_menu_entry_chars),
        )
        is_boilerplate = is_short & let(
            normalized,
            lambda text: F.exists(phrases, lambda phrase: text.contains(phrase)),
        )
        is_noisy = (
            F.regexp_count(line, F.lit(_NOISE_PATTERN))
            > 1 + n_chars * self.max_noise_per_char
        )
        return (
            F.when(~line.rlike(WORD_PATTERN), F.lit(None).cast("string"))
            .when(
                is_menu | (is_short & normalized.isin(*self.menu_labels)), "navigation"
            )
            .when(is_boilerplate, "boilerplate")
            .when(~line.rlike(_SENTENCE_PUNCTUATION_PATTERN) | is_noisy, "punctuation")
        )


def _items_with_duplicate_keys(items: Column, sorted_keys: Column) -> Column:
    """Return the items whose key occurs more than once in the parallel array ``sorted_keys``."""
    return let(
        sorted_keys,
        lambda keys: F.filter(
            items,
            lambda _, i: (F.get(keys, i) == F.get(keys, i + 1))
            | (F.get(keys, i) == F.get(keys, i - 1)),
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram is packed into a long, with its hash in the high bits and its position in the low bits. Sorting these
    rules out most trigrams cheaply; the remaining candidates are sorted and compared as text.
    """
    position_mask = 2**31 - 1

    def get_trigram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(3)]

    def pack_trigram(start: Column) -> Column:
        return F.xxhash64(*get_trigram(start)).bitwiseAND(~position_mask) + start

    def unpack_trigram(key: Column) -> Column:
        start = key.bitwiseAND(position_mask).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("text"), start.alias("start")
        )

    candidates = let(
        F.sort_array(
            F.transform(F.sequence(F.lit(0), F.size(words) - 3), pack_trigram)
        ),
        lambda keys: _items_with_duplicate_keys(
            keys, F.transform(keys, lambda key: F.shiftright(key, 31))
        ),
    )
    starts = let(
        F.sort_array(F.transform(candidates, unpack_trigram)),
        lambda trigrams: _items_with_duplicate_keys(
            trigrams["start"], trigrams["text"]
        ),
    )
    covered_positions = F.array_distinct(
        F.flatten(
            F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
        )
    )
    return F.when(F.size(words) > 3, F.size(covered_positions)).otherwise(0)


def _count_word_chars(text: Column) -> Column:
    for space in WHITE_SPACE:
        text = F.replace(text, F.lit(space))
    return F.length(text).cast("long")


def _compute_metrics(
    text: Column, words: Column, lines: Column, failures: Column
) -> Column:
    non_blank_lines = F.filter(lines, lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(
            non_blank_lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "lost_chars": _count_word_chars(
            F.concat_ws(
                "", F.filter(lines, lambda _, i: F.get(failures, i).isNotNull())
            )
        ),
    }
    line_results = F.transform(
        failures, lambda rule, i: F.struct(i.alias("line"), rule.alias("rule"))
    )
    return F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        F.filter(line_results, lambda line: line["rule"].isNotNull()).alias(
            "removed_lines"
        ),
        F.concat_ws(
            "\n", F.filter(lines, lambda _, i: F.get(failures, i).isNull())
        ).alias("clean_text"),
    )


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Clean each ``text`` line by line and evaluate the document-level rules. Adds these columns:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
      ``n_repeat_words`` (words in repeated trigrams), all computed on the original text;
    - ``removed_lines`` (0-based index and failed rule), ``lost_chars`` (their non-whitespace length), ``clean_text``;
    - ``base_failed``: too few words or too much repetition; ``kept``: not ``base_failed`` and not too much removed.

    A null text is treated as empty and is not kept. Rows are evaluated independently, so duplicates and nulls in other
    columns pass through, and empty input returns an empty DataFrame. Input columns of the same name are overwritten.
    """
    text = F.col("text")

    def evaluate_lines(lines: Column) -> Column:
        failures_expr = F.transform(lines, lambda line: rules.failure(line))
        words_expr = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
        return let(
            failures_expr,
            lambda failures: let(
                words_expr, lambda words: _compute_metrics(text, words, lines, failures)
            ),
        )

    # Use a generator (inline) so the metrics are evaluated once per row, regardless of downstream selects or filters.
    stashed_df = stash_columns(docs, text=null_to_empty("text"))
    metrics_df = stashed_df.select(
        "*", F.inline(F.array(let(F.split(text, "\n"), evaluate_lines)))
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    within_loss_limit = 100 * F.col("lost_chars") <= rules.max_lost_percent * F.col(
        "word_chars"
    )
    flagged_df = metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_loss_limit}
    )
    return restore_columns(
        flagged_df, docs, *flagged_df.columns[len(stashed_df.columns) :]
    )
