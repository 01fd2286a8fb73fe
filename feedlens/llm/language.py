"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of a language or text, by descending frequency.
A text is assigned the language whose profile has the smallest out-of-place distance to its own.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.batches import split_batch, iter_values
from feedlens.llm.corpus import null_to_empty
from feedlens.operators.ordered import top_k

UNDETERMINED = "und"
PROFILE_SIZE = 1000
# Every task holds all profiles in memory. This limit allows 5,000 languages, or about 100 MB.
MAX_PROFILE_ROWS = 5_000_000

_OTHER, _LETTER, _MARK = range(3)
_SPACE = ord(" ")
_CODE_POINT_BITS = 21
_CODE_POINT_MASK = (1 << _CODE_POINT_BITS) - 1
_SLICE_BYTES = 1 << 20
# Large enough to amortize NumPy call overhead, and small enough to fit in the CPU cache.
_SCORING_SLICE_BYTES = 1 << 16


def _build_character_classes() -> np.ndarray:
    """Build a lookup table classifying each code point as a letter, combining mark or other."""
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    characters = str(
        np.arange(len(char_classes), dtype="<u4"), "utf-32-le", "surrogatepass"
    )
    for char_class, pattern in (_LETTER, r"\p{L}+"), (_MARK, r"\p{M}+"):
        for run in regex.finditer(pattern, characters):
            char_classes[run.start() : run.end()] = char_class
    return char_classes


_CHARACTER_CLASSES = _build_character_classes()


def _padded_words(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all lowercased words, and each text's offsets into that array.

    A word is a letter followed by any letters and combining marks. Each word is preceded by one
    space, and the last word is followed by two.
    """
    lowered = [f" {text.lower()}" for text in texts]
    code_points = np.frombuffer("".join([*lowered, "  "]).encode("utf-32-le"), "<u4")
    char_classes = _CHARACTER_CLASSES.take(code_points)
    in_word = char_classes == _LETTER
    if len(marks := np.flatnonzero(char_classes == _MARK)):
        # Combining marks are part of a word only if their base character is.
        bases = np.maximum.accumulate(
            np.where(char_classes[marks - 1] == _MARK, 0, marks - 1)
        )
        in_word[marks] = in_word[bases]
    keep_indices = np.flatnonzero(np.append(in_word[:-2] | in_word[1:-1], [True, True]))
    code_points = np.maximum(code_points * in_word, _SPACE)[keep_indices]
    return code_points.astype(np.int64), keep_indices.searchsorted(
        np.cumsum([0, *map(len, lowered)])
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype, since NumPy radix-sorts small types."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, plus the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def _merge_prefixes(
    ngrams: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop the last character of each sorted n-gram and merge runs that share a prefix."""
    prefixes = ngrams >> _CODE_POINT_BITS
    prefix_bounds = _run_bounds(prefixes)
    return prefixes[prefix_bounds[:-1]], bounds[prefix_bounds]


def _sorted_trigrams(
    code_points: np.ndarray, text_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort trigrams within each text and return the distinct ones with their run boundaries."""
    trigrams = (
        code_points[:-2] << _CODE_POINT_BITS | code_points[1:-1]
    ) << _CODE_POINT_BITS | code_points[2:]
    for start, stop in pairwise(text_bounds.tolist()):
        trigrams[start:stop].sort()
    # No run spans two texts: a text's first trigram starts with a space, and its last does not.
    bounds = _run_bounds(trigrams)
    return trigrams[bounds[:-1]], bounds


def _counts_by_length(
    texts: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield 3-, 2- and 1-gram counts. Shorter n-grams prefix longer ones, so one sort suffices."""
    code_points, text_bounds = _padded_words(texts)
    text_ids = np.repeat(_downcast(np.arange(len(texts))), np.diff(text_bounds))
    ngrams, bounds = _sorted_trigrams(code_points, text_bounds)
    in_word = (ngrams >> _CODE_POINT_BITS & _CODE_POINT_MASK) != _SPACE
    yield text_ids[bounds[:-1]][in_word], ngrams[in_word], np.diff(bounds)[in_word]
    ngrams, bounds = _merge_prefixes(ngrams, bounds)
    yield text_ids[bounds[:-1]], ngrams, np.diff(bounds)
    ngrams, bounds = _merge_prefixes(ngrams, bounds)
    in_word = ngrams != _SPACE
    yield text_ids[bounds[:-1]][in_word], ngrams[in_word], np.diff(bounds)[in_word]


def _count_by_text(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of text index, n-gram and count, with n-grams ascending per text."""
    trigrams, bigrams, unigrams = _counts_by_length(texts)
    return tuple(map(np.concatenate, zip(unigrams, bigrams, trigrams)))


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 1- to 3-grams of a text's lowercased, space-padded words, with counts.

    Each n-gram's code points are packed into one integer. N-grams are returned in ascending order.
    """
    _, ngrams, counts = _count_by_text([text])
    return ngrams, counts


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in split_batch(batch, _SLICE_BYTES):
            for language in chunk["lang"].unique():
                texts = chunk["text"].filter(pc.equal(chunk["lang"], language))
                ngrams, counts = count_ngrams(" ".join(texts.to_pylist()))
                languages = pa.repeat(language, len(ngrams))
                yield pa.record_batch(
                    {"lang": languages, "ngram": ngrams, "count": counts}
                )


def learn_profiles(examples: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """Build a profile for each ``lang`` from all of its ``text``, as ``lang, ngram, rank`` rows.

    Ranks are zero-based. Frequency ties are broken by n-gram length, then by code points. Rows with
    a null in either column are dropped; duplicate rows are counted.
    """
    counts = (
        examples.select("lang", "text")
        .dropna()
        .mapInArrow(_partial_counts, "lang string, ngram long, count long")
        .groupBy("lang", "ngram")
        .agg(F.sum("count").alias("count"))
    )
    ranked = top_k(counts, ["lang"], [F.desc("count"), "ngram"], size)
    return ranked.select("lang", "ngram", (F.col("rank") - 1).alias("rank"))


class _Profiles:
    """An index of all language profiles, sorted by n-gram."""

    def __init__(self, table: pa.Table, size: int):
        table = table.sort_by("ngram")
        self._size = size
        self._names, self._languages = np.unique(
            table["lang"].to_numpy(), return_inverse=True
        )
        self._ngrams = table["ngram"].to_numpy()
        self._ranks = table["rank"].to_numpy()

    def nearest(self, texts: Sequence[str]) -> Iterator[tuple[str, float]]:
        """Yield each text's nearest language and its relative margin over the runner-up."""
        text_ids, ngrams, counts = _count_by_text(texts)
        order = np.lexsort((_downcast(counts.max(initial=0) - counts), text_ids))
        stops = np.bincount(text_ids, minlength=len(texts)).cumsum()
        for start, stop in pairwise([0, *stops.tolist()]):
            yield self._verdict(ngrams[order[start:stop][: self._size]])

    def _verdict(self, profile: np.ndarray) -> tuple[str, float]:
        if not (len(profile) and len(self._names)):
            return UNDETERMINED, 0.0
        distances = self._distances(profile)
        best, runner_up = np.sort(np.append(distances, len(profile) * self._size))[:2]
        return self._names[distances.argmin()], float(
            (runner_up - best) / max(runner_up, 1)
        )

    def _distances(self, profile: np.ndarray) -> np.ndarray:
        """Sum the rank differences per language. Missing n-grams incur the maximum penalty."""
        starts = np.searchsorted(self._ngrams, profile, "left")
        n_matches = np.searchsorted(self._ngrams, profile, "right") - starts
        text_ranks = np.repeat(np.arange(len(profile)), n_matches)
        indices = (
            np.arange(len(text_ranks))
            + (starts - (n_matches.cumsum() - n_matches))[text_ranks]
        )
        match_scores = np.maximum(
            self._size - np.abs(self._ranks[indices] - text_ranks), 0
        )
        language_scores = np.bincount(
            self._languages[indices], match_scores, len(self._names)
        )
        return len(profile) * self._size - language_scores


def identify_language(
    text: Column | str, profiles: DataFrame, size: int = PROFILE_SIZE
) -> Column:
    """Predict the language of the full text, as a struct of ``lang_pred`` and a 0-1 ``score``.

    The score is the relative distance margin over the runner-up. Ties score 0 and resolve to the
    first language in code point order. Returns ``und`` with score 0 if the text is null or has no
    letters, or if there are no profiles. The result does not depend on other columns or rows.
    """
    table = (
        profiles.select("lang", "ngram", "rank").limit(MAX_PROFILE_ROWS + 1).toArrow()
    )
    if len(table) > MAX_PROFILE_ROWS:
        raise ValueError(
            f"the profiles have over {MAX_PROFILE_ROWS} rows; is lang a language?"
        )
    profile_index = _Profiles(table, size)
    result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        predictions = []
        for chunk in split_batch(
            pa.record_batch({"text": texts}), _SCORING_SLICE_BYTES
        ):
            predictions += profile_index.nearest(list(iter_values(chunk["text"])))
        return pa.array(predictions, result_type)

    return predict_language(null_to_empty(text))
