"""Classify each paragraph of a text and confirm the predictions against licence templates.

The model is compiled into a single SQL expression, so a scan is a projection with no shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.llm.arrays import bind, nested_literal, count_below
from feedlens.llm.licences.features import (
    is_feature,
    extract_ngrams,
    split_paragraphs,
    tokenize,
)
from feedlens.llm.licences.training import LicenceModel

MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.6


def _predict_probabilities(ngrams: Column, model: LicenceModel) -> Column:
    """Predict the probability of each licence family from a paragraph's n-grams."""
    vocabulary = sorted(model.weights)
    terms = nested_literal(vocabulary)
    weights = nested_literal([model.weights[ngram] for ngram in vocabulary])

    def add_weights(logits: Column, ngram: Column) -> Column:
        return F.zip_with(
            logits,
            weights[count_below(terms, ngram)],
            lambda logit, weight: logit + weight,
        )

    def softmax(logits: Column) -> Column:
        return F.transform(
            logits,
            lambda logit: 1
            / F.aggregate(logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - logit)),
        )

    features = F.filter(ngrams, lambda ngram: ngram.isin(vocabulary))
    return F.aggregate(features, nested_literal(model.intercepts), add_weights, softmax)


def _template_similarity(ngrams: Column, templates: Column) -> Column:
    """Return the highest fraction of any template's n-grams contained in the paragraph."""
    similarities = F.transform(
        templates,
        lambda template: F.size(F.array_intersect(template, ngrams))
        / F.greatest(F.size(template), F.lit(1)),
    )
    return F.array_max(similarities)


def detect_licences(
    text: Column | str,
    model: LicenceModel,
    min_probability: float = MIN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
) -> Column:
    """Scan the full text and return a finding per paragraph classified as a licence, in order.

    Each finding is a struct of the zero-based ``paragraph`` index, ``family``, calibrated
    ``probability``, ``similarity`` to the family's nearest template, and a ``confirmed`` flag set
    when that reaches ``min_similarity``. A paragraph is treated as unknown and omitted if the
    unknown class ranks first (including ties), no family reaches ``min_probability``, or all its
    words are out of vocabulary. Null or empty text has no findings. The result does not depend on
    other columns or rows.
    """
    keywords = sorted(
        {word for ngram in model.weights for word in ngram.split() if is_feature(word)}
    )

    def build_finding(index: Column, ngrams: Column, probs: Column) -> Column:
        probability = F.array_max(probs)
        family_index = (F.array_position(probs, probability) - 1).cast("int")
        finding = bind(
            _template_similarity(ngrams, nested_literal(model.templates)[family_index]),
            lambda similarity: F.struct(
                index.alias("paragraph"),
                nested_literal(model.families)[family_index].alias("family"),
                probability.alias("probability"),
                similarity.alias("similarity"),
                (similarity >= min_similarity).alias("confirmed"),
            ),
        )
        return F.when((family_index > 0) & (probability >= min_probability), finding)

    def classify(paragraph: Column, index: Column) -> Column:
        def predict(ngrams: Column) -> Column:
            return bind(
                _predict_probabilities(ngrams, model),
                lambda probs: build_finding(index, ngrams, probs),
            )

        def predict_if_has_keyword(tokens: Column) -> Column:
            return F.when(
                F.exists(tokens, lambda token: token.isin(keywords)),
                bind(extract_ngrams(tokens), predict),
            )

        return bind(tokenize(paragraph), predict_if_has_keyword)

    return F.filter(
        F.transform(split_paragraphs(text), classify),
        lambda finding: finding.isNotNull(),
    )
