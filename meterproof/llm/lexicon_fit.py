"""Train a toxicity lexicon on a bounded sample of labelled documents.

Spark computes document frequencies to find the words and stems associated with the toxic label,
and the bigrams in which they are benign. A sparse logistic regression then weights the terms, so a
word that merely co-occurs with toxic ones, as in many duplicates of one toxic text, gets no weight.
"""

from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from functools import cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterproof.llm.batches import rechunk_batches
from meterproof.llm.corpus import bounded_sample, select_id_and_text, text_tag
from meterproof.llm.folding import TextNormalizer
from meterproof.llm.toxicity import Lexicon, LexiconMatcher, length_scale
from meterproof.sources.scratch import materialize, staged

MAX_LABELLED = 50_000
STEM_LENGTHS = range(4, 9)
MIN_DOCUMENTS = 3
MIN_LIFT = 8
MIN_G_STATISTIC = 10.83
L1_PENALTY = 0.3
L2_PENALTY = 0.01
N_ITERATIONS = 40


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Collection[str] = (),
    max_labelled: int = MAX_LABELLED,
) -> Lexicon:
    """Fit a lexicon on the documents that ``labels`` (``doc_id, toxic``) marks as 0 or 1.

    At most ``max_labelled`` documents are used, sampled by a hash of their IDs. Duplicate texts
    count once in the significance test. Every term that passes becomes a regression feature, and
    learned exceptions are appended to ``exceptions``. Null labels and IDs are ignored, and a
    document with conflicting labels is treated as toxic. Unless both classes are present, the
    lexicon is empty and flags nothing as toxic.
    """
    valid_labels = labels.filter("toxic IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    with staged(
        valid_labels.groupBy("doc_id").agg(F.expr("max(toxic) = 1 AS toxic"))
    ) as valid_labels:
        sampled_labels = materialize(
            bounded_sample(valid_labels, valid_labels.count(), max_labelled, "doc_id")
        )
    examples = select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")
    examples = examples.groupBy("doc_id", "toxic").agg(
        F.max_by("text", text_tag()).alias("text")
    )
    if sampled_labels.select("toxic").distinct().count() < 2:
        return Lexicon({}, tuple(exceptions))

    with staged(examples) as examples:
        terms = _select_significant_terms(examples)
        candidates = dict.fromkeys(terms, 1.0)
        exceptions = (
            *exceptions,
            *_find_exception_phrases(examples, Lexicon(candidates)),
        )
        featurize = partial(_count_term_hits, lexicon=Lexicon(candidates, exceptions))
        schema = "doc_id bigint, toxic boolean, terms array<int>, amounts array<double>"
        features = examples.mapInArrow(featurize, schema).toArrow().sort_by("doc_id")
    weights, bias = _fit_logistic_regression(features, len(terms))
    return Lexicon(
        {t: float(w) for t, w in zip(terms, weights) if w > 0}, exceptions, bias
    )


def _select_significant_terms(examples: DataFrame) -> list[str]:
    """Return all terms overrepresented in deduplicated toxic texts, by lift and a G-test."""
    duplicate_groups = examples.groupBy("toxic", F.sha2("text", 256))
    unique_ids = materialize(
        duplicate_groups.agg(F.min("doc_id").alias("doc_id")).select("doc_id", "toxic")
    )
    n_toxic, n_clean = unique_ids.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    unique_examples = examples.join(F.broadcast(unique_ids), "doc_id", "left_semi")
    counts = _document_frequencies(unique_examples, _extract_words_and_stems)
    counts = counts.filter(
        f"toxic >= {MIN_DOCUMENTS} AND toxic / {n_toxic} >= {MIN_LIFT} * clean / {n_clean}"
    )
    pooled_rate = f"((toxic + clean) / {n_toxic + n_clean})"
    cell_exprs = [
        f"if({observed} = 0, 0, {observed} * ln({observed} / ({total} * {rate})))"
        for label, total in (("toxic", n_toxic), ("clean", n_clean))
        for observed, rate in (
            (label, pooled_rate),
            (f"({total} - {label})", f"(1 - {pooled_rate})"),
        )
    ]
    g_statistics = counts.selectExpr("phrase", f"2 * ({' + '.join(cell_exprs)}) AS g")
    significant = g_statistics.filter(F.col("g") >= MIN_G_STATISTIC).orderBy(
        F.desc("g"), "phrase"
    )
    return [row.phrase for row in significant.collect()]


def _find_exception_phrases(examples: DataFrame, lexicon: Lexicon) -> list[str]:
    """Return bigrams of a term and an adjacent word that occur almost only in clean documents."""
    counts = _document_frequencies(
        examples, partial(_extract_context_phrases, lexicon=lexicon)
    )
    benign = counts.filter(f"clean >= {MIN_DOCUMENTS} AND clean >= {MIN_LIFT} * toxic")
    return [row.phrase for row in benign.orderBy(F.desc("clean"), "phrase").collect()]


def _document_frequencies(examples: DataFrame, extract_phrases) -> DataFrame:
    """Return ``phrase, toxic, clean``: the document frequency of each phrase in each class."""

    def count_phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches):
            counts = {True: Counter(), False: Counter()}
            phrases_per_doc = extract_phrases(chunk["text"].to_pylist())
            for is_toxic, phrases in zip(chunk["toxic"].to_pylist(), phrases_per_doc):
                counts[is_toxic].update(phrases)
            for is_toxic, class_counts in counts.items():
                n_docs = np.fromiter(class_counts.values(), np.int64)
                columns = [
                    pa.array(list(class_counts), pa.string()),
                    n_docs * is_toxic,
                    n_docs * (not is_toxic),
                ]
                yield pa.record_batch(columns, names=["phrase", "toxic", "clean"])

    partial_counts = examples.mapInArrow(
        count_phrases, "phrase string, toxic bigint, clean bigint"
    )
    totals = (F.sum(name).alias(name) for name in ("toxic", "clean"))
    return partial_counts.groupBy("phrase").agg(*totals)


def _extract_words_and_stems(texts: list[str]) -> Iterator[set[str]]:
    @cache
    def expand_word(word: str) -> tuple[str, ...]:
        return word, *(f"{word[:n]}*" for n in STEM_LENGTHS if n <= len(word))

    for normalized in map(TextNormalizer(), texts):
        yield set(chain.from_iterable(map(expand_word, set(normalized.split()))))


def _extract_context_phrases(texts: list[str], lexicon: Lexicon) -> Iterator[set[str]]:
    matcher = LexiconMatcher(lexicon)
    for normalized in map(matcher.fold, texts):
        bigrams = set()
        for start, end, _ in matcher.hits(normalized):
            end = normalized.index(" ", end)
            if start > 0:
                bigrams.add(normalized[normalized.rindex(" ", 0, start) + 1 : end])
            if end < len(normalized) - 1:
                bigrams.add(normalized[start + 1 : normalized.index(" ", end + 1)])
        yield bigrams


def _count_term_hits(
    batches: Iterable[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    """Yield sparse features per document: matched term indices and length-scaled hit counts."""
    matcher = LexiconMatcher(lexicon)
    term_to_index = {term: i for i, term in enumerate(lexicon.weights)}
    for chunk in rechunk_batches(batches):
        term_indices, scaled_counts = [], []
        for normalized in map(matcher.fold, chunk["text"].to_pylist()):
            hits, scale = Counter(
                hit.term for hit in matcher.hits(normalized)
            ), length_scale(normalized)
            term_indices.append([term_to_index[term] for term in hits])
            scaled_counts.append([n * scale for n in hits.values()])
        features = chunk.select(["doc_id", "toxic"])
        features = features.append_column(
            "terms", pa.array(term_indices, pa.list_(pa.int32()))
        )
        yield features.append_column(
            "amounts", pa.array(scaled_counts, pa.list_(pa.float64()))
        )


def _fit_logistic_regression(
    features: pa.Table, n_terms: int
) -> tuple[np.ndarray, float]:
    """Fit a non-negative elastic-net logistic regression by coordinate descent with Newton steps.

    The bias is kept negative, so a text with no matching terms is never classified as toxic.
    """
    labels = features["toxic"].to_numpy()
    term_lists = features["terms"].combine_chunks()
    term_indices = term_lists.flatten().to_numpy()
    doc_indices = term_lists.value_parent_indices().to_numpy()
    values = features["amounts"].combine_chunks().flatten().to_numpy()
    entries_by_term = np.split(
        term_indices.argsort(stable=True),
        np.bincount(term_indices, minlength=n_terms).cumsum(),
    )
    weights = np.zeros(n_terms)
    bias = 0.0
    scores = np.zeros(len(labels))
    for _ in range(N_ITERATIONS):
        probs = _sigmoid(bias + scores)
        step = (labels - probs).sum() / (1 + (probs * (1 - probs)).sum())
        bias = min(bias + float(np.clip(step, -2, 2)), -1.0)
        gradients = np.bincount(
            term_indices, values * (labels - probs)[doc_indices], n_terms
        )
        for j in np.flatnonzero((weights > 0) | (gradients > L1_PENALTY)):
            rows = doc_indices[entries_by_term[j]]
            x = values[entries_by_term[j]]
            probs = _sigmoid(bias + scores[rows])
            penalized_gradient = (
                x @ (labels[rows] - probs) - L1_PENALTY - L2_PENALTY * weights[j]
            )
            step = penalized_gradient / (x**2 @ (probs * (1 - probs)) + L2_PENALTY)
            step = max(min(step, 0.5), -0.5, -weights[j])
            weights[j] += step
            scores[rows] += step * x
    return weights, bias


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
