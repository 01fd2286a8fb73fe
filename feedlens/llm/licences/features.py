"""SQL expressions for paragraph splitting and word n-gram extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.llm.arrays import bind
from feedlens.llm.corpus import null_to_empty, extract_words

# N-grams made up entirely of stop words carry no signal and are not used as features.
STOP_WORDS = frozenset(
    """a all alle and any are as at be by can for has have he her in into is it its los may no not
    of on or she that the their this to todos tous was with you""".split()
)

# A newline ends a paragraph unless it is a line wrap within a sentence.
_PARAGRAPH_END = r"\n(?:(?<![\p{L},]\n)(?<![\p{L},]\r\n)|[ \t\r]*+\n)\s*+"
_TOKEN = r"[\p{L}\p{N}]++"


def split_paragraphs(text: Column | str) -> Column:
    """Split a text into paragraphs."""
    return F.split(null_to_empty(text), _PARAGRAPH_END)


def tokenize(paragraph: Column | str) -> Column:
    """Split a paragraph into lowercase words and numbers, normalizing "licence" to "license"."""
    return extract_words(
        F.replace(F.lower(paragraph), F.lit("licenc"), F.lit("licens")), _TOKEN
    )


def extract_ngrams(tokens: Column) -> Column:
    """Return the distinct unigrams and bigrams of a token array."""

    def add_bigrams(unigrams: Column) -> Column:
        bigrams = F.transform(
            unigrams, lambda token, i: F.concat_ws(" ", F.get(unigrams, i - 1), token)
        )
        return F.array_union(unigrams, bigrams)

    return bind(tokens, add_bigrams)


def is_feature(ngram: str) -> bool:
    """Return whether an n-gram contains a word that is neither a stop word nor a number."""
    return any(not (word in STOP_WORDS or word.isdigit()) for word in ngram.split())
