"""A weighted lexicon, matched against folded text in one pass (Aho and Corasick, 1975)."""

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.llm.arrays import nested_literal
from feedlens.llm.batches import iter_values
from feedlens.llm.toxicity.folding import folded_words

# Match counts are normalised per this many words. It is also added to each text's length as
# smoothing, so one word does not weigh 100 times more in a short comment than in a paragraph.
PIVOT_WORDS = 100
STEM_WILDCARD = "*"

_SENTENCE_END = re.compile(r"[.!?…]\s")


@dataclass(frozen=True)
class Lexicon:
    """The log-odds of toxicity are ``bias`` plus each entry's weight times its density in the text.

    An entry is a word, a phrase, or a stem ending in ``*``. Matches contained in one of the
    ``exceptions`` are ignored. Phrases and exceptions never match across sentence boundaries.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0


# Abusive English terms, followed by milder insults that also have benign uses.
_ABUSE = (
    "asshole*",
    "bastard*",
    "bitch*",
    "cretin*",
    "dumbass*",
    "fuck*",
    "go to hell",
    "idiot*",
    "imbecile*",
    "kill yourself",
    "moron*",
    "piece of shit",
    "scum",
    "scumbag*",
)
_INSULTS = (
    "clown",
    "disgusting",
    "dumb",
    "garbage",
    "jerk",
    "loser*",
    "pathetic",
    "shut up",
    "stupid",
    "trash",
    "ugly",
    "worthless",
)
# Benign phrases that contain one of the terms above.
_EXCEPTIONS = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "dumb terminal",
    "garbage can",
    "garbage collect*",
    "idiot proof",
    "jerk chicken",
    "keep it simple stupid",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash can",
    "ugly duckling",
)

BASIC_LEXICON = Lexicon(
    dict.fromkeys(_ABUSE, 6.0) | dict.fromkeys(_INSULTS, 3.5), _EXCEPTIONS
)


def _canonical_form(words: Sequence[str]) -> str:
    """Join and pad words with spaces, mapping l to i because 1 and | can represent either."""
    return f" {' '.join(words)} ".replace("l", "i")


def entry_pattern(entry: str) -> str:
    """Return an entry's search pattern. Entries with the same pattern match the same words."""
    pattern = _canonical_form(folded_words(entry))
    return pattern[:-1] if entry.endswith(STEM_WILDCARD) else pattern


class Matcher:
    """An Aho-Corasick automaton over a lexicon's entries and exceptions."""

    def __init__(self, lexicon: Lexicon):
        self._automaton = Automaton()
        exceptions = ((None, phrase) for phrase in lexicon.exceptions)
        for index, entry in [*enumerate(lexicon.weights), *exceptions]:
            if (pattern := entry_pattern(entry)).strip():
                self._automaton.add_word(
                    pattern, (index, len(pattern), len(pattern.strip()))
                )
        self._automaton.make_automaton()

    def densities(self, text: str) -> list[tuple[int, float]]:
        """Return the index and length-normalised count of each matched entry, sorted by index."""
        sentences = list(map(folded_words, _SENTENCE_END.split(text)))
        # Sentences are separated by a double space, which no pattern contains.
        canonical_text = "".join(map(_canonical_form, sentences))
        matches, exception_offsets = [], set()
        raw_matches = (
            self._automaton.iter(canonical_text) if len(self._automaton) else ()
        )
        for end, (index, pattern_length, stripped_length) in raw_matches:
            start = end - pattern_length + 2
            if index is None:
                exception_offsets.update(range(start, start + stripped_length))
            else:
                matches.append((index, range(start, start + stripped_length)))
        counts = Counter(
            index for index, span in matches if not exception_offsets.issuperset(span)
        )
        scale = PIVOT_WORDS / (sum(map(len, sentences)) + PIVOT_WORDS)
        return [(index, count * scale) for index, count in sorted(counts.items())]


def match_densities(text: Column | str, lexicon: Lexicon) -> Column:
    """Apply ``Matcher.densities`` to the full text, returning ``entry, density`` structs."""
    result_type = pa.list_(
        pa.struct([("entry", pa.int32()), ("density", pa.float64())])
    )

    @F.arrow_udf("array<struct<entry: int, density: double>>")
    def densities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(lexicon)
        for texts in batches:
            yield pa.array(
                [matcher.densities(value or "") for value in iter_values(texts)],
                result_type,
            )

    return densities(text)


def toxicity_probability(
    text: Column | str, lexicon: Lexicon = BASIC_LEXICON
) -> Column:
    """Return the probability that a text is toxic, scoring it in full regardless of length.

    Null or empty text scores the same as text with no matches. The result is independent of other
    columns and rows.
    """
    weights = nested_literal([float(weight) for weight in lexicon.weights.values()])
    log_odds = F.aggregate(
        match_densities(text, lexicon),
        F.lit(float(lexicon.bias)),
        lambda acc, match: acc + weights[match["entry"]] * match["density"],
    )
    return 1 / (1 + F.exp(-log_odds))
