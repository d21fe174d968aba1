"""A toxicity classifier trained by weak supervision.

1. Lexicon and regex labeling functions (LFs) vote on every document. If manual labels are provided, additional
   LFs are learned from them to cover words and languages missing from the built-in lexicons.
2. A generative label model estimates LF accuracies and correlations from the votes on the whole corpus, and
   converts each vote bitmask (the `ballot` column) into a probabilistic label.
3. A logistic regression is trained on those probabilistic labels. It also uses term features, so it
   generalizes beyond the LFs.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuerec.llm.batches import rebatch_by_text_size, iter_utf8_bytes
from venuerec.llm.label_model import LabelModel
from venuerec.llm.voters import (
    STEM_MARKER,
    LabelingFunction,
    count_terms,
    apply_labeling_functions,
    default_labeling_functions,
)
from venuerec.operators.joins import lookup_join
from venuerec.runtime.scratch import materialize
from venuerec.runtime.sizing import ensure_parallelism

SAMPLE_ROWS = 20_000

# Distinct vote bitmasks are collected to the driver; this limit caps their number at 2 ** 22.
MAX_LABELING_FUNCTIONS = 22

# Maximum number of terms in a learned lexicon or the classifier's vocabulary.
MAX_TERMS = 4096

# Minimum G-test statistic for a term to indicate toxicity (p is about 0.0001).
MIN_EVIDENCE = 15.0

# A toxic text counts as covered once it contains this many terms from a learned lexicon.
MAX_EXPLANATORY_TERMS = 3

# L2 regularization strength, relative to the loss summed over all texts.
REGULARIZATION = 0.5
MAX_ITERATIONS = 40

# Non-term classifier features. The colon prevents collisions with words.
VOTE_FEATURE = "vote:{}"
LENGTH_FEATURES = tuple(f"length:{bits}" for bits in range(20))


@dataclass(frozen=True)
class ToxicityModel:
    voters: tuple[LabelingFunction, ...]
    label_model: LabelModel
    weights: dict[str, float]
    intercept: float

    def voter_accuracies(self) -> dict[str, float]:
        """Return the label model's estimated accuracy for each labeling function, excluding abstentions."""
        accuracies = self.label_model.accuracies(_vote_labels(self.voters))
        return {
            lf.name: accuracy for lf, accuracy in zip(self.voters, accuracies.tolist())
        }


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lfs: Sequence[LabelingFunction] | None = None,
    sample_rows: int = SAMPLE_ROWS,
) -> ToxicityModel:
    """Train a toxicity model on `docs` and optional manual `labels` (doc_id, toxic), where toxic is 0 or 1.

    The label model is fitted on every document. Lexicons and the classifier are fitted on a bounded sample: the
    distinct texts of about `sample_rows` labeled documents plus as many from the full corpus. Labels that are
    null or match no document are ignored, and conflicting labels resolve to toxic. Null texts are treated as
    empty. Without any training signal, the model predicts every text as non-toxic.
    """
    spark = docs.sparkSession
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "nvl(string(text), '') AS text")
    labels = (
        spark.createDataFrame([], "doc_id bigint, toxic int")
        if labels is None
        else labels
    )
    labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(toxic) AS toxic"
    ).filter("toxic IN (0, 1)")
    labels = materialize(
        labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labels"
    )

    sample = _sample_documents(docs, labels, sample_rows)
    lfs = (
        *(default_labeling_functions() if lfs is None else lfs),
        *_learn_labeling_functions(sample.filter("toxic IS NOT NULL")),
    )
    if len(lfs) > MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"at most {MAX_LABELING_FUNCTIONS} voters are supported, the learned ones included"
        )

    @F.arrow_udf("bigint")
    def compute_vote_masks(texts: pa.Array) -> pa.Array:
        return pa.array(
            (vote_mask for vote_mask, _ in apply_labeling_functions(lfs, texts)),
            pa.int64(),
        )

    doc_votes = (
        ensure_parallelism(docs)
        .select("doc_id", compute_vote_masks("text").alias("ballot"))
        .join(labels, "doc_id", "left")
    )
    label_model, posteriors = _fit_label_model(doc_votes, lfs)
    featurized = materialize(_featurize_sample(sample, lfs), "described")
    training_data = lookup_join(featurized, posteriors, ["ballot"]).selectExpr(
        "features AS terms", "nvl(toxic, belief) AS toxic"
    )
    return ToxicityModel(lfs, label_model, *_fit_classifier(training_data, len(lfs)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` in [0, 1] and a `predicted` label, which is 1 when the score is at least 0.5.

    Each row is scored independently on its full text, so duplicates get the same score. Null texts are treated
    as empty.
    """
    lfs = model.voters
    weights = model.weights
    intercept = model.intercept

    @F.arrow_udf("double")
    def sum_weights(texts: pa.Array) -> pa.Array:
        vocabulary = frozenset(weights)
        sums = (
            math.fsum(map(weights.get, vocabulary.intersection(features)))
            for _, features in _extract_features(lfs, texts)
        )
        return pa.array(sums, pa.float64())

    scored = ensure_parallelism(docs).withColumn(
        "score", 1 / (1 + F.exp(-intercept - sum_weights(F.col("text").cast("string"))))
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _sample_documents(
    docs: DataFrame, labels: DataFrame, sample_rows: int
) -> DataFrame:
    """Sample distinct (text, toxic) rows by hashing the id, so that only sampled texts are shuffled."""

    def is_sampled(population_size: int) -> Column:
        return F.shiftrightunsigned(
            F.xxhash64("doc_id"), 11
        ) / 2**53 < sample_rows / max(population_size, 1)

    in_labeled_sample = is_sampled(labels.count())
    in_corpus_sample = is_sampled(docs.count())
    sample = (
        docs.filter(F.isnotnull("doc_id") & (in_labeled_sample | in_corpus_sample))
        .join(labels.filter(in_labeled_sample), "doc_id", "left")
        .filter(F.isnotnull("toxic") | in_corpus_sample)
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    return ensure_parallelism(materialize(sample, "sample"))


def _select_toxic_terms(texts: DataFrame) -> list[str]:
    """Select `terms` that occur mostly in `toxic` texts and pass a G-test, strongest first. Accepts soft labels."""
    base_rate = texts.agg(F.avg("toxic")).first()[0]
    if not base_rate or base_rate >= 1:
        return []
    g_statistic = (
        f"2 * (hits * ln(hits / (texts * {base_rate:e})) "
        f"+ (texts - hits) * nvl(ln((texts - hits) / (texts * {1 - base_rate:e})), 0))"
    )
    grouped = texts.select(F.explode("terms").alias("term"), "toxic").groupBy("term")
    toxic_terms = (
        grouped.agg(F.count("*").alias("texts"), F.sum("toxic").alias("hits"))
        .filter(f"hits > texts * {max(base_rate, 0.5):e}")
        .selectExpr("term", f"round({g_statistic}, 6) AS evidence")
        .filter(F.col("evidence") >= MIN_EVIDENCE)
    )
    return [
        row.term
        for row in toxic_terms.orderBy(F.desc("evidence"), "term").take(MAX_TERMS)
    ]


def _learn_labeling_functions(labeled_docs: DataFrame) -> list[LabelingFunction]:
    """Learn labeling functions from the words and stems that cover the toxic texts.

    Copies of a single toxic text make all its rare words look predictive. Terms are therefore selected
    greedily, strongest first, and only if they occur in a toxic text not yet covered by stronger terms.
    """

    @F.arrow_udf("array<string>")
    def extract_terms(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array([list(count_terms(text))], pa.list_(pa.string()))
                for text in iter_utf8_bytes(texts)
            ]
        )

    texts = materialize(
        labeled_docs.select(extract_terms("text").alias("terms"), "toxic"), "terms"
    )
    if not (toxic_terms := _select_toxic_terms(texts)):
        return []
    vectorizer = CountVectorizerModel.from_vocabulary(
        toxic_terms, inputCol="terms", outputCol="found"
    )
    toxic_rows = (
        vectorizer.transform(texts.filter("toxic = 1")).select("found").collect()
    )
    postings = defaultdict(list)
    for text_index, row in enumerate(toxic_rows):
        for term_index in row.found.indices:
            postings[toxic_terms[term_index]].append(text_index)

    def select_covering_terms(candidates: list[str]) -> frozenset[str]:
        selected = set()
        coverage = np.zeros(len(toxic_rows), int)
        for term in candidates:
            if (coverage[postings[term]] < MAX_EXPLANATORY_TERMS).any():
                selected.add(term)
                coverage[postings[term]] += 1
        return frozenset(selected)

    words = select_covering_terms(
        [term for term in toxic_terms if not term.endswith(STEM_MARKER)]
    )
    stems = select_covering_terms(
        [term for term in toxic_terms if term.endswith(STEM_MARKER)]
    )
    return [
        *(
            LabelingFunction(
                f"{min_hits} learned words", terms=words, min_hits=min_hits
            )
            for min_hits in range(1, MAX_EXPLANATORY_TERMS + 1)
        ),
        LabelingFunction("learned families", terms=stems),
    ]


def _vote_labels(lfs: Sequence[LabelingFunction]) -> np.ndarray:
    return np.array([lf.toxic for lf in lfs], int)


def _fit_label_model(
    doc_votes: DataFrame, lfs: Sequence[LabelingFunction]
) -> tuple[LabelModel, DataFrame]:
    """Fit the label model and return it with the posterior of each observed vote bitmask, as (ballot, belief)."""
    count_exprs = (
        F.count_if(F.expr(condition))
        for condition in ("toxic IS NULL", "toxic = 0", "toxic = 1")
    )
    counts = doc_votes.groupBy("ballot").agg(*count_exprs).toArrow().sort_by("ballot")
    vote_masks, unlabeled_counts, *labeled_counts = (
        column.to_numpy() for column in counts.columns
    )
    votes = vote_masks[:, None] >> np.arange(len(lfs)) & 1
    model = LabelModel.fit(
        votes, _vote_labels(lfs), unlabeled_counts, np.stack(labeled_counts)
    )
    posteriors = pa.table({"ballot": vote_masks, "belief": model.posterior(votes)})
    return model, materialize(
        doc_votes.sparkSession.createDataFrame(
            posteriors, "ballot bigint, belief double"
        ),
        "beliefs",
    )


def _extract_features(
    lfs: Sequence[LabelingFunction], texts: pa.Array
) -> Iterator[tuple[int, list[str]]]:
    """Yield each text's vote bitmask and classifier features: terms, LF votes and length buckets."""
    for vote_mask, terms in apply_labeling_functions(lfs, texts):
        vote_features = [
            VOTE_FEATURE.format(bit)
            for bit in range(vote_mask.bit_length())
            if vote_mask >> bit & 1
        ]
        yield vote_mask, [
            *terms,
            *vote_features,
            *LENGTH_FEATURES[: len(terms).bit_length()],
        ]


def _featurize_sample(sample: DataFrame, lfs: Sequence[LabelingFunction]) -> DataFrame:
    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            vote_masks, features = zip(*_extract_features(lfs, batch["text"]))
            vote_masks = pa.array(vote_masks, pa.int64())
            features = pa.array(features, pa.list_(pa.string()))
            yield pa.record_batch(
                {"toxic": batch["toxic"], "ballot": vote_masks, "features": features}
            )

    return sample.mapInArrow(
        featurize_batches, "toxic int, ballot bigint, features array<string>"
    )


def _fit_classifier(
    training_data: DataFrame, num_lfs: int
) -> tuple[dict[str, float], float]:
    """Fit a logistic regression and return its weights and intercept.

    A text with soft label p becomes a toxic example with weight p and a non-toxic one with weight 1 - p.
    """
    num_texts, toxic_weight = training_data.agg(
        F.count("*"), F.expr("nvl(sum(toxic), 0)")
    ).first()
    if min(toxic_weight, num_texts - toxic_weight) < 0.5:
        return {}, math.log((toxic_weight + 0.5) / (num_texts - toxic_weight + 1))
    vote_features = map(VOTE_FEATURE.format, range(num_lfs))
    vocabulary = list(
        dict.fromkeys(
            [*vote_features, *LENGTH_FEATURES, *_select_toxic_terms(training_data)]
        )
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="terms", outputCol="features", binary=True
    )
    weighted_rows = vectorizer.transform(training_data).selectExpr(
        "features", "stack(2, 1D, toxic, 0D, 1 - toxic) AS (label, weight)"
    )
    examples = (
        weighted_rows.groupBy("features", "label")
        .agg(F.sum("weight").alias("weight"))
        .filter("weight > 0")
    )
    model = LogisticRegression(
        weightCol="weight",
        regParam=REGULARIZATION / num_texts,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    ).fit(materialize(examples, "examples"))
    weights = {
        feature: weight
        for feature, weight in zip(vocabulary, model.coefficients.toArray().tolist())
        if weight
    }
    return weights, model.intercept
