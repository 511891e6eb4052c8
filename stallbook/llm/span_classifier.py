"""A weakly supervised span classifier that generalizes beyond its labeling functions.

A model trained on the same inputs as a labeling function would only memorize that function's word list. Each
candidate therefore has two views, spelling and context, and each view is also trained alone on the candidates
labeled from the other (co-training; Collins and Singer, 1999). Dictionary matches supervise the context features,
and names that follow a cue supervise the spelling features. Feature hashing and scoring use built-in Spark functions.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    row_number,
    split,
    tanh,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from stallbook.llm.weak_supervision import (
    ABSTAIN,
    AGAINST,
    FOR,
    Example,
    LabelModel,
    fit_logistic,
)

BUCKETS = 1 << 15

# Prior probability that a span is positive. Unlabeled candidates regularize their features towards it with a
# fraction of a label's weight: enough that a few noisy votes cannot make a common context look predictive.
PRIOR = 0.1
PRIOR_LOG_ODDS = log(PRIOR / (1 - PRIOR))
UNLABELLED_WEIGHT = 0.05


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic regression model with one weight per feature hash bucket."""

    weights: np.ndarray

    @classmethod
    def fit(cls, candidates: DataFrame, max_training_rows: int) -> "SpanClassifier":
        """Train on `find_matches` rows with `spelling_votes` and `context_votes`. The input is scanned twice.

        Labeling function accuracies are estimated from all rows. The regression samples at most `max_training_rows`
        per stratum (the positive, negative or unlabeled candidates of a kind), weighted by inverse sampling rate.
        """
        votes = concat("spelling_votes", "context_votes")
        label = when(array_contains(votes, FOR), FOR).when(
            array_contains(votes, AGAINST), AGAINST
        )
        stratified_df = candidates.withColumns(
            {"votes": votes, "stratum": concat_ws(":", "kind", label)}
        )
        vote_counts = sorted(
            stratified_df.groupBy("kind", "stratum", "votes").count().collect()
        )
        stratum_sizes = sum(
            (Counter({row.stratum: row["count"]}) for row in vote_counts), Counter()
        )
        sample = (
            _sample(stratified_df, stratum_sizes, max_training_rows)
            if vote_counts
            else []
        )
        return cls(
            fit_logistic(
                list(
                    _examples(sample, stratum_sizes, _estimate_posteriors(vote_counts))
                ),
                BUCKETS,
                PRIOR_LOG_ODDS,
            )
        )

    def probability(self) -> Column:
        """Return the predicted probability that a candidate is a true match."""
        # A single string literal reaches the JVM in one call and is constant-folded into an array.
        weights = split(
            lit(",".join(f"{weight:.6g}" for weight in self.weights)), ","
        ).cast("array<double>")
        buckets = _hash_features(
            concat(spelling_features(), context_features(), vote_features())
        )
        margin = aggregate(
            buckets, lit(PRIOR_LOG_ODDS), lambda acc, bucket: acc + weights[bucket]
        )
        return (1 + tanh(margin / 2)) / 2


def spelling_features() -> Column:
    """Return a candidate's word shape, words and character trigrams, with all digits normalized to 0."""
    shape = regexp_replace(
        regexp_replace(_normalize_digits("value"), r"\p{Ll}+", "a"), r"\p{Lu}", "A"
    )
    normalized = lower(_normalize_digits("value"))
    trigrams = regexp_extract_all(
        concat(lit(" "), normalized, lit(" ")), lit("(?=(...))"), lit(1)
    )
    return concat(
        _prefix_with_tag("shape", array(shape)),
        _prefix_with_tag("word", split(normalized, " ")),
        _prefix_with_tag("run", trigrams),
    )


def context_features() -> Column:
    """Return the two nearest tokens (words or symbols) and their bigram for each side of a candidate."""
    features = []
    for side, direction in (("before", -1), ("after", 1)):
        tokens = regexp_extract_all(
            lower(_normalize_digits(side)), lit(r"[\p{L}0]+|[^ ]"), lit(0)
        )
        first_token, second_token = (
            coalesce(try_element_at(tokens, lit(offset * direction)), lit(""))
            for offset in (1, 2)
        )
        ngrams = (
            concat(lit("1 "), first_token),
            concat(lit("2 "), second_token),
            concat_ws(" ", first_token, second_token),
        )
        features.append(_prefix_with_tag(side, array(*ngrams)))
    return concat(*features)


def vote_features() -> Column:
    """Return the votes other than abstentions, each prefixed with its labeling function's index."""

    def format_vote(vote: Column, labeler_index: Column) -> Column:
        return when(vote != ABSTAIN, concat_ws(" ", labeler_index, vote))

    return _prefix_with_tag(
        "vote",
        array_compact(
            transform(concat("spelling_votes", "context_votes"), format_vote)
        ),
    )


def _estimate_posteriors(vote_counts: Sequence[Row]) -> dict[tuple, float]:
    """Return the posterior probability of a true match, keyed by `(kind, *votes)`."""
    posteriors = {}
    for kind in dict.fromkeys(row.kind for row in vote_counts):
        *_, votes, counts = map(
            np.array, zip(*(row for row in vote_counts if row.kind == kind))
        )
        keys = ((kind, *vote_pattern) for vote_pattern in votes.tolist())
        posteriors.update(zip(keys, LabelModel.fit(votes, counts).posterior(votes)))
    return posteriors


def _sample(rows: DataFrame, stratum_sizes: Mapping[str, int], count: int) -> list[Row]:
    """Sample the `count` rows with the lowest hash values from each stratum.

    A pre-filter limits the sort to about twice that many rows, regardless of stratum size.
    """
    stratum_size = map_from_arrays(
        lit(list(stratum_sizes)), lit(list(stratum_sizes.values()))
    )[col("stratum")]
    hashed_df = rows.withColumn("draw", xxhash64("doc_id", "start") / 2.0**64 + 0.5)
    rank = row_number().over(
        Window.partitionBy("stratum").orderBy("draw", "doc_id", "start")
    )
    ranked_df = hashed_df.filter(
        col("draw") * stratum_size <= 2 * count + 100
    ).withColumn("place", rank)
    views = {
        "spelling": spelling_features(),
        "context": context_features(),
        "cast": vote_features(),
    }
    sample_df = ranked_df.filter(col("place") <= count).select(
        *["stratum", "place", "kind", "spelling_votes", "context_votes"],
        *(_hash_features(features).alias(name) for name, features in views.items()),
    )
    return sorted(sample_df.collect())


def _examples(
    sample: Sequence[Row],
    stratum_sizes: Mapping[str, int],
    posteriors: Mapping[tuple, float],
) -> Iterator[Example]:
    """Yield weighted training examples for the combined and individual views.

    Single-view examples use a feature value of 2, so combining both views averages their log-odds.
    """
    sample_counts = Counter((row.kind, row.stratum) for row in sample)
    stratum_weights = {
        stratum: stratum_sizes[stratum] / count
        for (_, stratum), count in sample_counts.items()
    }
    min_weights = {
        kind: min(
            stratum_weights[stratum]
            for other_kind, stratum in sample_counts
            if other_kind == kind
        )
        for kind, _ in sample_counts
    }
    for row in sample:
        target = posteriors[row.kind, *row.spelling_votes, *row.context_votes]
        weight = stratum_weights[row.stratum] / min_weights[row.kind]
        if row.cast:
            yield Example(row.spelling + row.context + row.cast, target, weight)
        for view, other_votes in (
            (row.spelling, row.context_votes),
            (row.context, row.spelling_votes),
        ):
            if any(vote != ABSTAIN for vote in other_votes):
                yield Example(view, target, weight, value=2)
            else:
                yield Example(view, PRIOR, weight * UNLABELLED_WEIGHT, value=2)


def _normalize_digits(column: str) -> Column:
    return translate(column, "123456789", "0" * 9)


def _prefix_with_tag(tag: str, texts: Column) -> Column:
    return transform(texts, lambda text: concat(lit(f"{tag} "), text))


def _hash_features(features: Column) -> Column:
    return transform(
        features,
        lambda feature: (crc32(concat_ws(" ", "kind", feature)) % BUCKETS).cast("int"),
    )
