"""Score toxicity with k-nearest neighbours over labelled examples, using TF-IDF cosine similarity.

Toxicity depends on only a few words, so similarity over the full vocabulary would match on language and topic
instead. The vectors therefore have one dimension per word or stem associated with the toxic label, plus a single
out-of-vocabulary (OOV) dimension for all other words. Document frequencies are computed over the whole corpus.
"""

import math
from collections import Counter
from dataclasses import dataclass, field, replace
from functools import cached_property, lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskspark.llm.blockmax import BlockMaxIndex, SparseVector
from deskspark.llm.tasks import map_partitions, map_rows
from deskspark.llm.texts import (
    shingles,
    prepare_texts,
    bind_once,
    exclude_documents,
    split_words,
)
from deskspark.operators.sampling import uniform_sample
from deskspark.operators.staging import materialize, materialize_with, spread

_STEM_LENGTHS = (4, 5, 6, 7, 8)
_OOV_INDEX = 0
_MIN_LIFT = 10
_EVIDENCE_TYPE = "array<struct<example_id: bigint, cosine: double, examples: bigint, toxic_examples: bigint>>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Model hyperparameters. ``max_examples`` caps the training set and, with ``max_terms``, the model size."""

    neighbours: int = 9
    max_examples: int = 100_000
    max_terms: int = 2_000
    # Added to each distance before inverse-distance weighting so that no single neighbour dominates the vote.
    distance_floor: float = 0.1
    seed: int = 42


@dataclass(frozen=True)
class Vocabulary:
    """Vocabulary of whole words and stems (marked with a trailing ``*``). Term IDs start at 1.

    Terms after the first ``proven`` entries may have been selected by chance. By the rule of three, a term absent from
    n clean words may still occur in clean text at a rate of 3 / n, so in long texts only occurrences in excess of
    that ``chance_rate`` are counted for these terms.
    """

    terms: tuple[str, ...]
    proven: int = 0
    chance_rate: float = 0.0

    @cached_property
    def _numbers(self) -> dict[str, int]:
        return {term: term_id for term_id, term in enumerate(self.terms, 1)}

    @cached_property
    def _openings(self) -> frozenset[str]:
        return frozenset(term[: _STEM_LENGTHS[0]] for term in self.terms)

    def count(self, text: str) -> tuple[list[int], list[int]]:
        """Return the text's sorted term IDs and their counts, adjusted for chance occurrences.

        The OOV count is rounded down to a power of two so that texts of similar length can share a vector.
        """
        words = split_words(text)
        prefixes = self._openings
        prefix_length = _STEM_LENGTHS[0]
        counts, n_oov = Counter(), len(words)
        for word in [word for word in words if word[:prefix_length] in prefixes]:
            term_ids = [
                self._numbers[term]
                for term in _expand_with_stems({word})
                if term in self._numbers
            ]
            counts.update(term_ids)
            n_oov -= bool(term_ids)
        if chance_count := int(len(words) * self.chance_rate):
            counts -= Counter(
                {term_id: chance_count for term_id in counts if term_id > self.proven}
            )
        if n_oov:
            counts[_OOV_INDEX] = 1 << n_oov.bit_length() - 1
        return sorted(counts), [counts[term_id] for term_id in sorted(counts)]


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted k-NN model. ``examples`` has one row per indexed vector: minimum doc_id, example count, toxic count."""

    vocabulary: Vocabulary
    idf: np.ndarray
    index: BlockMaxIndex
    examples: np.ndarray
    settings: ToxicitySettings = field(default_factory=ToxicitySettings)
    slope: float = 0.0
    intercept: float = -math.inf

    def poll(
        self, term_ids, counts, held_out_label: int | None = None
    ) -> tuple[float, list[tuple]]:
        """Return the inverse-distance-weighted toxic fraction of the nearest neighbours, and those neighbours.

        Examples with identical vectors share the remaining top-k slots. Pass ``held_out_label`` when the text is
        itself a training example to exclude it from the vote (leave-one-out).
        """
        k = self.settings.neighbours
        indices, similarities = self.index.nearest(
            compute_tfidf_vector(term_ids, counts, self.idf), k + 1
        )
        first_ids, group_sizes, toxic_counts = self.examples[indices].T
        if held_out_label is not None and len(indices):
            group_sizes[0] -= 1
            toxic_counts[0] = np.clip(
                toxic_counts[0] - held_out_label, 0, group_sizes[0]
            )
        top_k_counts = np.diff(np.minimum(np.cumsum(group_sizes), k), prepend=0)
        weights = top_k_counts / (1 - similarities + self.settings.distance_floor)
        vote = (
            weights @ (toxic_counts / np.maximum(group_sizes, 1)) / weights.sum()
            if top_k_counts.any()
            else 0.0
        )
        return float(vote), list(
            zip(
                *(
                    column[top_k_counts > 0].tolist()
                    for column in (first_ids, similarities, group_sizes, toxic_counts)
                )
            )
        )

    def probability(self, vote: float) -> float:
        return (1 + math.tanh((self.slope * vote + self.intercept) / 2)) / 2

    def score(self, docs: DataFrame) -> DataFrame:
        """Score unseen documents, returning the same columns as :func:`score_toxicity`."""
        return _score(_count_terms(prepare_texts(docs), self.vocabulary), self)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``score``, ``predicted``, matched ``terms`` and nearest-neighbour ``evidence``.

    ``labels`` has the columns ``doc_id`` and ``toxic``. The score is the calibrated probability of label 1 and depends
    only on the text. Null labels are ignored, and a document with several labels takes the maximum. Null or empty
    text has no neighbours and gets the lowest score. If no document is labelled, every score is 0. Duplicate rows
    and null IDs are scored normally, and other columns are ignored.
    """
    model, term_counts = _fit(prepare_texts(docs), labels, settings)
    return _score(term_counts, model)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit the model used by :func:`score_toxicity` and return it for scoring later batches."""
    return _fit(prepare_texts(docs), labels, settings)[0]


def drop_toxic(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Drop rows whose ID is predicted toxic by :func:`score_toxicity`, preserving all columns."""
    return exclude_documents(
        docs, score_toxicity(docs, labels, settings).filter("predicted = 1")
    )


def compute_tfidf_vector(term_ids, counts, idf: np.ndarray) -> SparseVector:
    """Return the L2-normalized TF-IDF vector, using sublinear (logarithmic) term frequencies."""
    term_ids = np.asarray(term_ids, np.int64)
    weights = (1 + np.log(np.asarray(counts, np.float64))) * idf[term_ids]
    return term_ids, weights / (math.sqrt(weights @ weights) or 1)


def _expand_with_stems(words: set[str]) -> set[str]:
    return words.union(
        *(
            {word[:length] + "*" for word in words if len(word) >= length}
            for length in _STEM_LENGTHS
        )
    )


def _fit(
    texts: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> tuple[ToxicityModel, DataFrame]:
    train_labels, n_examples, n_toxic = materialize_with(
        _sample_training_examples(texts, labels, settings),
        F.count("*"),
        F.count_if(F.col("toxic") == 1),
    )
    train_labels = F.broadcast(train_labels)
    vocabulary = _select_discriminative_terms(
        texts.join(train_labels, "doc_id"), n_examples, n_toxic, settings.max_terms
    )

    term_counts, n_docs = materialize_with(
        _count_terms(texts, vocabulary), F.count("*")
    )
    doc_freqs = np.zeros(len(vocabulary.terms) + 1)
    for term_id, doc_freq in (
        term_counts.select(F.explode("terms")).groupBy("col").count().collect()
    ):
        doc_freqs[term_id] = doc_freq
    idf = np.log((1 + n_docs) / (1 + doc_freqs)) + 1

    examples = materialize(
        term_counts.join(train_labels, "doc_id")
        .groupBy("terms", "counts")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("size"),
            F.sum("toxic").alias("toxic"),
        )
    )
    # Sort so that vectors sharing their most discriminative terms are adjacent in the index.
    rows = sorted(
        examples.collect(),
        key=lambda row: (
            [term_id for term_id in row.terms if term_id],
            row.counts,
            row.first_id,
        ),
    )
    index = BlockMaxIndex(
        [compute_tfidf_vector(row.terms, row.counts, idf) for row in rows], len(idf)
    )
    model = ToxicityModel(
        vocabulary,
        idf,
        index,
        np.array([row[2:] for row in rows], int).reshape(-1, 3),
        settings,
    )
    return (_calibrate(model, examples) if rows else model), term_counts


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample up to ``max_examples`` labelled IDs, deduplicated by MinHash and label to avoid overweighting copies."""
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.max((F.col("toxic").cast("int") > 0).cast("int")).alias("toxic")
    )
    sample = materialize(
        uniform_sample(doc_labels, settings.max_examples, settings.seed, key="doc_id")
    )
    text_shingles = bind_once(F.split("text", r"\s+"), lambda words: shingles(words, 5))
    min_hash = F.array_min(
        F.transform(text_shingles, lambda shingle: F.xxhash64(shingle))
    ).alias("min_hash")
    min_hash_groups = (
        texts.join(F.broadcast(sample), "doc_id")
        .select("doc_id", "toxic", min_hash)
        .groupBy("min_hash", "toxic")
    )
    return (
        min_hash_groups.agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", "toxic")
        .distinct()
    )


def _select_discriminative_terms(
    examples: DataFrame, n_examples: int, n_toxic: int, max_terms: int
) -> Vocabulary:
    """Select terms significantly more frequent in toxic than in clean examples, by descending log-likelihood gain."""
    if not 0 < n_toxic < n_examples:
        return Vocabulary(())
    example_terms = map_rows(
        examples.select("text", "toxic"),
        lambda text, toxic: (
            " ".join(_expand_with_stems(set(split_words(text)))) or None,
            toxic,
        ),
        "terms string, toxic int",
    )
    class_counts = example_terms.select(
        F.explode(F.split("terms", " ")).alias("term"), "toxic"
    ).groupBy("term")
    class_counts = class_counts.agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")
    )
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    n_clean = n_examples - n_toxic
    split_log_likelihood = _log_likelihood(toxic_count, clean_count) + _log_likelihood(
        n_toxic - toxic_count, n_clean - clean_count
    )
    gain = split_log_likelihood - _log_likelihood(F.lit(n_toxic), F.lit(n_clean))
    candidates = class_counts.filter(
        (toxic_count * n_clean >= _MIN_LIFT * clean_count * n_toxic)
        & (gain >= math.log(n_examples))
    )
    top_terms = (
        candidates.select("term", gain.alias("gain"))
        .orderBy(F.desc("gain"), "term")
        .limit(max_terms)
        .collect()
    )
    word_counts = map_rows(
        examples.filter("toxic = 0").select("text"),
        lambda text: (len(split_words(text)),),
        "words bigint",
    )
    n_clean_words = word_counts.agg(F.sum("words")).first()[0]
    # Correct for multiple comparisons: the more words tested, the higher the gain one can reach by chance.
    n_significant = sum(
        row.gain >= math.log(n_examples * (n_clean_words or 1)) for row in top_terms
    )
    return Vocabulary(
        tuple(row.term for row in top_terms),
        n_significant,
        3 / n_clean_words if n_clean_words else 0.0,
    )


def _log_likelihood(toxic_count: Column, clean_count: Column) -> Column:
    """Return the Bernoulli log-likelihood of the class counts at their empirical rate."""
    return sum(
        F.when(n > 0, n * F.log(n / (toxic_count + clean_count))).otherwise(0.0)
        for n in (toxic_count, clean_count)
    )


def _count_terms(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    schema = "doc_id bigint, terms array<int>, counts array<int>"
    return map_rows(
        texts, lambda doc_id, text: (doc_id, *vocabulary.count(text)), schema
    )


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit a logistic curve to the training examples' leave-one-out votes (Platt scaling)."""
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)

    def compute_held_out_votes(rows):
        for term_ids, counts, _, group_size, toxic_count in rows:
            for label, weight in enumerate((group_size - toxic_count, toxic_count)):
                if weight:
                    yield round(
                        broadcast_model.value.poll(term_ids, counts, label)[0], 3
                    ), label, weight

    held_out_votes = map_partitions(
        spread(examples),
        compute_held_out_votes,
        "vote double, label int, weight bigint",
    )
    vote, label, weight = np.array(
        sorted(held_out_votes.groupBy("vote", "label").sum("weight").collect())
    ).T
    n_toxic = weight @ label
    n_clean = weight @ (1 - label)
    target = np.where(label == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([vote, np.ones_like(vote)])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = (1 + np.tanh(features @ coefficients / 2)) / 2
        hessian = features.T * (
            weight * probabilities * (1 - probabilities)
        ) @ features + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, features.T @ (weight * (target - probabilities))
        )
    if coefficients[0] < 0:
        coefficients = 0.0, math.log((n_toxic + 1) / (n_clean + 1))
    return replace(
        model, slope=float(coefficients[0]), intercept=float(coefficients[1])
    )


def _score(term_counts: DataFrame, model: ToxicityModel) -> DataFrame:
    broadcast_model = term_counts.sparkSession.sparkContext.broadcast(model)

    def score_partition(rows):
        local_model = broadcast_model.value
        get_cached_vote = lru_cache(10_000)(local_model.poll)
        for doc_id, term_ids, counts in rows:
            vote, evidence = get_cached_vote(tuple(term_ids), tuple(counts))
            score = local_model.probability(vote)
            matched_terms = [
                local_model.vocabulary.terms[term_id - 1]
                for term_id in term_ids
                if term_id != _OOV_INDEX
            ]
            yield doc_id, score, int(score >= 0.5), matched_terms, evidence

    schema = f"doc_id bigint, score double, predicted int, terms array<string>, evidence {_EVIDENCE_TYPE}"
    return map_partitions(term_counts, score_partition, schema)
