"""Multi-label toxicity classification with a chain of linear classifiers (Read et al., 2011).

Each link in the chain is a logistic regression over a text's terms and the probabilities of all
earlier categories. It is trained on out-of-fold probabilities, which match the uncertainty seen at
inference time. In-sample probabilities would make it overweight the earlier classifiers.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.corpus import to_utf8_bytes, with_struct_fields
from tickloom.llm.sparse import FeatureSets
from tickloom.llm.training import (
    MAX_TRAINING_BYTES,
    MAX_TRAINING_ROWS,
    Adagrad,
    collect_labelled_sample,
    lists_to_matrix,
    prior_logit,
    sigmoid,
)
from tickloom.llm.words import Texts, Words, build_byte_class_table, iter_text_slices

# English keywords that suggest the category of a text already labelled toxic.
CATEGORY_CUES = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("kill", "murder", "shoot", "stab", "strangle"),
}

STEM_BYTES = 6
# A stem is recurring if it occurs at least twice in a text, and at least once per this many words.
RECURRENCE_WORDS = 500
DESCENT_STEPS = 200
LASSO = 0.1
# A term is selected only if its log frequency ratio between positive and negative examples
# exceeds 1 after subtracting this many standard errors.
SELECTION_ERRORS = 1.5

_LETTERS = build_byte_class_table(
    (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256))
)
_SIEVE_SLOTS = 2**18
# Above the bits the hash prefilter reads, so a stem passes if its recurrence term has a weight.
_RECURRENCE_BIT = 2**30
_ROWS_AT_ONCE = 1024


@dataclass(frozen=True)
class CategoryClassifier:
    """Logistic model for one category, with weights for vocabulary terms and earlier categories."""

    bias: float
    term_weights: np.ndarray
    chain_weights: np.ndarray

    def probabilities(self, terms: FeatureSets, earlier: np.ndarray) -> np.ndarray:
        chain_logits = (earlier * self.chain_weights).sum(axis=1)
        return sigmoid(self.bias + terms.sums(self.term_weights) + chain_logits)


@dataclass(frozen=True)
class ClassifierChain:
    """Per-category classifiers in chain order, sharing a sorted vocabulary of term hashes."""

    vocabulary: np.ndarray
    links: Mapping[str, CategoryClassifier]

    def probabilities(self, terms: FeatureSets) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per category."""
        terms = terms.numbered_by(self.vocabulary)
        probs = np.empty((len(terms), 0))
        for link in self.links.values():
            probs = np.column_stack([probs, link.probabilities(terms, probs)])
        return probs


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    cues: Mapping[str, Sequence[str]] = CATEGORY_CUES,
    folds: int = 3,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ClassifierChain:
    """Fit a classifier chain to the binary ``categories`` columns of ``labels``, in order.

    The last category is the overall toxicity label. Unannotated categories can be weakly labelled
    through ``cues`` and come first in the chain: a text is a positive example if its overall label
    is 1 and it contains a cue word. The sample is capped at ``max_rows`` texts and ``max_bytes``
    in total. A category with no positive examples is never predicted as likely.
    """

    @F.arrow_udf("array<int>")
    def terms_udf(column: pa.Array) -> pa.Array:
        return FeatureSets.stacked(
            [_extract_terms(texts) for texts in iter_text_slices(column)]
        ).to_arrow()

    sample = collect_labelled_sample(
        docs,
        labels.select("doc_id", *categories),
        terms_udf(to_utf8_bytes()),
        max_rows,
        max_bytes,
    )
    terms = FeatureSets.from_arrow(sample["features"].combine_chunks())
    annotated_labels = dict(
        zip(categories, lists_to_matrix(sample["labels"], len(categories)).T == 1)
    )
    weak_labels = {
        name: annotated_labels[categories[-1]] & _contains_any(terms, cues[name])
        for name in cues
    }
    return fit_chain(terms, weak_labels | annotated_labels, folds)


def fit_chain(
    terms: FeatureSets, targets: Mapping[str, np.ndarray], folds: int
) -> ClassifierChain:
    """Fit one classifier per boolean target, assigning row ``i`` to fold ``i % folds``."""
    positive_rows = np.flatnonzero(np.any(list(targets.values()), axis=0))
    vocabulary = np.unique(terms.take(positive_rows).features)
    rows = np.arange(len(terms))
    batches = np.split(rows, rows[_ROWS_AT_ONCE::_ROWS_AT_ONCE])
    terms = FeatureSets.stacked(
        [terms.take(batch).numbered_by(vocabulary) for batch in batches]
    )
    fold_counts = [
        _document_frequencies(terms, rows[fold::folds], len(vocabulary))
        for fold in range(folds)
    ]

    links, earlier = {}, np.empty((len(terms), 0))
    for name, target in targets.items():
        links[name] = _fit_link(terms, earlier, target, rows, sum(fold_counts))
        out_of_fold = np.empty(len(terms))
        for fold in range(folds):
            held_out_rows = rows[fold::folds]
            train_rows = rows[rows % folds != fold]
            link = _fit_link(
                terms, earlier, target, train_rows, sum(fold_counts) - fold_counts[fold]
            )
            out_of_fold[held_out_rows] = link.probabilities(
                terms.take(held_out_rows), earlier[held_out_rows]
            )
        earlier = np.column_stack([earlier, out_of_fold])
    return _prune_unused_terms(vocabulary, links)


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Add ``p_<category>`` per category, and ``flagged`` where the last exceeds ``threshold``.

    Scores the full text without a shuffle. Null or empty text has no terms and gets each
    classifier's base rate. Each input row produces one output row, including duplicates and rows
    with a null id. Existing columns with these names are replaced, and empty input yields empty
    output.
    """
    column_names = [f"p_{name}" for name in chain.links]
    prefilter = np.zeros(_SIEVE_SLOTS, bool)
    prefilter[chain.vocabulary % _SIEVE_SLOTS] = True

    @F.arrow_udf(", ".join(f"`{name}` double" for name in column_names))
    def probabilities_udf(column: pa.Array) -> pa.Array:
        batch_probs = [
            chain.probabilities(_extract_terms(texts, prefilter))
            for texts in iter_text_slices(column)
        ]
        return pa.StructArray.from_arrays(
            list(np.concatenate(batch_probs).T), column_names
        )

    scored = with_struct_fields(docs, probabilities_udf(to_utf8_bytes()), column_names)
    return scored.withColumn("flagged", F.col(column_names[-1]) > threshold)


def _term_hashes(words: Words) -> np.ndarray:
    return (words.hashes() >> 33).view(np.int64)


def _extract_terms(texts: Texts, prefilter: np.ndarray | None = None) -> FeatureSets:
    """Extract hashed terms from each text: words, stems and an extra term per recurring stem.

    Recurrence distinguishes texts that use a stem heavily from long texts that contain it by
    chance. The optional ``prefilter`` bitmap avoids sorting terms that have no weight.
    """
    words = texts.lower().words(_LETTERS)

    def apply_prefilter(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        selection = (
            slice(None) if prefilter is None else prefilter[hashes & (_SIEVE_SLOTS - 1)]
        )
        return words.owners[selection], hashes[selection]

    word_terms = apply_prefilter(_term_hashes(words))
    stem_terms = apply_prefilter(_term_hashes(words.stems(STEM_BYTES)))
    row_indices, hashes = map(
        np.concatenate,
        zip(word_terms, stem_terms, _recurring_stems(*stem_terms, words.counts)),
    )
    return FeatureSets.of(row_indices, hashes, len(texts))


def _recurring_stems(
    row_indices: np.ndarray, stems: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and recurrence term hash of each recurring stem."""
    pairs, counts = np.unique(row_indices << 31 | stems, return_counts=True)
    pairs = pairs[
        (counts > 1) & (counts * RECURRENCE_WORDS >= word_counts[pairs >> 31])
    ]
    return pairs >> 31, (pairs & (2**31 - 1)) ^ _RECURRENCE_BIT


def _contains_any(terms: FeatureSets, cue_words: Sequence[str]) -> np.ndarray:
    cues = Texts.of([word.encode() for word in cue_words]).lower().words(_LETTERS)
    return (
        terms.where(np.isin(terms.features, _term_hashes(cues).astype(np.int32))).counts
        > 0
    )


def _document_frequencies(
    terms: FeatureSets, rows: np.ndarray, width: int
) -> np.ndarray:
    """Count how many of ``rows`` contain each term."""
    return np.bincount(terms.take(rows).features, minlength=width)


def _fit_link(
    terms: FeatureSets,
    earlier: np.ndarray,
    target: np.ndarray,
    rows: np.ndarray,
    row_counts: np.ndarray,
) -> CategoryClassifier:
    """Select the terms predictive of ``target`` in ``rows`` and fit a lasso logistic regression."""
    target, earlier = target[rows], earlier[rows]
    positive_counts = _document_frequencies(terms, rows[target], len(row_counts))
    smoothed_pos = positive_counts + 0.5
    smoothed_neg = row_counts - positive_counts + 0.5
    log_ratio = np.log(smoothed_pos / (target.sum() + 1)) - np.log(
        smoothed_neg / ((~target).sum() + 1)
    )
    is_predictive = (positive_counts >= 2) & (
        log_ratio - SELECTION_ERRORS * np.sqrt(1 / smoothed_pos + 1 / smoothed_neg) > 1
    )
    selected = np.flatnonzero(is_predictive)
    train_terms = (
        terms.where(is_predictive[terms.features]).take(rows).numbered_by(selected)
    )

    bias = Adagrad(np.array([prior_logit(target)]), rate=1.0, damping=1.0)
    weights = Adagrad(np.zeros(len(selected)), rate=2.0, damping=1.0)
    chain_weights = Adagrad(np.zeros(earlier.shape[1]), rate=2.0, damping=1.0)
    for _ in range(DESCENT_STEPS):
        link = CategoryClassifier(bias.values[0], weights.values, chain_weights.values)
        errors = link.probabilities(train_terms, earlier) - target
        weights.step(train_terms.totals(errors, len(selected)), lasso=LASSO)
        chain_weights.step((earlier.T * errors).sum(axis=1), lasso=LASSO)
        bias.step(errors.sum(keepdims=True))

    term_weights = np.zeros(len(row_counts))
    term_weights[selected] = weights.values
    return CategoryClassifier(float(bias.values[0]), term_weights, chain_weights.values)


def _prune_unused_terms(
    vocabulary: np.ndarray, links: Mapping[str, CategoryClassifier]
) -> ClassifierChain:
    is_used = np.any([link.term_weights != 0 for link in links.values()], axis=0)
    return ClassifierChain(
        vocabulary[is_used],
        {
            name: replace(link, term_weights=link.term_weights[is_used])
            for name, link in links.items()
        },
    )
