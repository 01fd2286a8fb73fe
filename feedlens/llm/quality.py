"""Quality rules in the style of Rae et al. (2021): a table of thresholds on simple ratios.

The rules compile to a single SQL expression, so evaluating a corpus is a projection over its scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.llm.arrays import bind, index_range
from feedlens.llm.corpus import WORD_PATTERN, null_to_empty, extract_words

REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    a and are as at be by for from have in is it not of on or that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())

# Maps each ratio to its (numerator, denominator) count fields.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "letter_share": ("n_letters", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """Require ``measure`` (``n_words`` or a ``RATIOS`` key) to be between ``least`` and ``most``.

    Texts with fewer than ``from_words`` words are exempt because their ratios are too noisy.
    """

    measure: str
    least: float = float("-inf")
    most: float = float("inf")
    from_words: int = 0

    def __post_init__(self) -> None:
        if self.measure != "n_words" and self.measure not in RATIOS:
            raise ValueError(
                f"unknown measure {self.measure!r}; use n_words, {', '.join(RATIOS)}"
            )

    def is_broken(self, counts: Column) -> Column:
        """Return whether a text's ``counts`` violate the rule. An undefined ratio passes."""
        if self.measure in RATIOS:
            value = F.try_divide(*(counts[name] for name in RATIOS[self.measure]))
        else:
            value = counts[self.measure]
        out_of_range = ~value.between(float(self.least), float(self.most))
        return (counts["n_words"] >= self.from_words) & out_of_range.eqNullSafe(True)


RULES = (
    QualityRule("n_words", least=10, most=100_000),
    QualityRule("mean_word_length", least=2.5, most=12),
    QualityRule("symbols_per_word", most=0.1),
    QualityRule("letter_share", least=0.5, from_words=25),
    QualityRule("capital_share", most=0.5),
    QualityRule("stop_word_share", least=0.04, from_words=50),
    QualityRule("repeated_word_share", most=0.2),
    QualityRule("doubled_word_share", most=0.3),
    QualityRule("repeated_line_share", most=0.4),
    QualityRule("bullet_line_share", most=0.9),
    QualityRule("ellipsis_line_share", most=0.3),
)


def _count_words_in_repeats(by_window: Column) -> Column:
    """Count the words covered by duplicate n-grams, given all n-grams sorted by ``window``."""

    def is_duplicate(entry: Column, index: Column) -> Column:
        previous_ngram, next_ngram = (
            F.get(by_window, index + offset)["window"] for offset in (-1, 1)
        )
        return (entry["window"] == previous_ngram) | (entry["window"] == next_ngram)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    return bind(
        F.sort_array(F.filter(by_window, is_duplicate)["start"]), count_covered_words
    )


def _count_repeated_words(tokens: Column) -> Column:
    def ngram_at(start: Column) -> Column:
        return F.concat_ws(
            " ", *(tokens[start + offset] for offset in range(REPEAT_WINDOW))
        )

    def count_repeats(ngrams: Column) -> Column:
        entries = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
        )
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_distinct, 0).otherwise(
            bind(F.sort_array(entries), _count_words_in_repeats)
        )

    return bind(
        F.transform(index_range(F.size(tokens) - (REPEAT_WINDOW - 1)), ngram_at),
        count_repeats,
    )


def _text_counts(text: Column, stop_words: Sequence[str]) -> Column:
    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))

    def compute_counts(parts: Column) -> Column:
        tokens, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_letters": count_chars(r"\p{L}\p{M}"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_stop_words": F.size(
                F.filter(tokens, lambda w: F.lower(w).isin(list(stop_words)))
            ),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_doubled_words": F.size(
                F.filter(tokens, lambda w, i: w == F.get(tokens, i - 1))
            ),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
            ),
            "n_ellipsis_lines": F.regexp_count(
                text, F.lit(r"(?:\.\.\.|…)[ \t\r]*+(?:\n|\z)")
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind(
        F.struct(extract_words(text).alias("words"), non_blank_lines.alias("lines")),
        compute_counts,
    )


def quality_report(
    text: Column | str,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """Return a struct of full-text counts, failed measures (``broken``) and a ``kept`` flag.

    Lines are split on ``\\n`` and counted only if they contain a word. ``n_dup_lines`` counts lines
    that duplicate an earlier one; ``n_repeat_words`` counts words covered by a repeated 5-gram.
    Values equal to a threshold pass. Null text is treated as empty, with all counts 0. The result
    is independent of other columns and rows, and takes O(n log n) time in the text length.
    """

    def apply_rules(counts: Column) -> Column:
        results = (F.when(rule.is_broken(counts), rule.measure) for rule in rules)
        violations = F.filter(
            F.array(*results).cast("array<string>"), lambda name: name.isNotNull()
        )
        return counts.withField("broken", violations).withField(
            "kept", F.size(violations) == 0
        )

    return bind(_text_counts(null_to_empty(text), stop_words), apply_rules)
