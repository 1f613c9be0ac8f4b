"""Weakly supervised quality filtering with heuristic rules and a label model.

Each rule is a labeling function that votes good or bad, or abstains. No ground-truth labels are
needed: expectation-maximisation (EM) estimates each rule's accuracy from rule agreement across the
corpus. A document is kept if its posterior probability of being good meets a threshold, so a single
noisy rule does not reject it as it would if all rules had to pass.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, lit, struct, when

from lakemart.errors import ParameterError
from lakemart.llm.batches import map_batches
from lakemart.llm.rows import pack_document_columns, from_keyed_documents
from lakemart.llm.text_statistics import STATISTICS, text_statistics
from lakemart.llm.words import Words
from lakemart.sources.scratch import Scratch


@dataclass(frozen=True)
class Rule:
    """A labeling function defined by SQL predicates on text statistics; ``bad`` is tested first."""

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        """Return the rule's vote: -1 for bad, 1 for good, 0 to abstain."""
        return when(expr(self.bad), -1).when(expr(self.good), 1).otherwise(0)


_PUNCTUATION_COUNT_SQL = "(word_chars - n_letters - n_digits)"

# A single metric can indicate low quality but cannot establish high quality, so each positive rule
# requires several signals of natural prose.
RULES = (
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule("few_letters", bad="n_letters < 0.75 * (word_chars - n_digits)"),
    Rule("capitals", bad="n_capitals > 0.5 * n_letters"),
    Rule("exclamations", bad="n_exclamations > 0.25 * n_words"),
    Rule("digits", bad="n_digits > 0.5 * word_chars"),
    Rule("word_length", bad="word_chars not between 3 * n_words and 10 * n_words"),
    Rule("punctuation", bad=f"{_PUNCTUATION_COUNT_SQL} > 0.6 * n_words"),
    Rule("top_word", bad="n_top_word > 0.3 * n_words"),
    Rule("echoes", bad="n_echo_words > 0.2 * n_words"),
    Rule("small_vocabulary", bad="n_distinct_words < 2.5 * sqrt(n_words)"),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", bad="n_repeat_words > 0.2 * n_words"),
    Rule(
        "wording",
        good="n_letters > 0.9 * word_chars and n_distinct_words > pow(n_words, 0.83)",
    ),
    Rule(
        "sentences",
        good=f"n_stops > 0.02 * n_words and {_PUNCTUATION_COUNT_SQL} < 0.4 * n_words "
        "and n_echo_words < 0.1 * n_words",
    ),
)

# Hard filter: reject texts that are too short or too repetitive, regardless of the rule votes.
BASE_FAILURE_CONDITION = "n_words < 20 or 100 * n_repeat_words > 30 * n_words"

# Prior accuracy (also the initial estimate) and its weight in pseudo-counts. Smoothing keeps the
# estimates stable for low-coverage rules and small corpora.
_PRIOR_ACCURACY = 0.8
_PRIOR_VOTES = 20

# Clip the estimates so that a rule is never inverted or treated as perfectly accurate.
_ACCURACY_RANGE = (0.5, 0.99)
_GOOD_SHARE_RANGE = (0.05, 0.95)

# Limit on distinct vote patterns, since fitting collects one count per pattern to the driver.
_MAX_VOTE_PATTERNS = 1_000_000


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: Mapping[str, float]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its struct of rule votes."""
        evidence = (
            votes[name] * float(_logit(accuracy))
            for name, accuracy in self.accuracies.items()
        )
        return 1 / (1 + exp(-sum(evidence, lit(float(_logit(self.good_share))))))


def _logit(probability):
    return np.log(probability / (1 - probability))


def compute_rule_votes(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, full-text statistics and a ``votes`` struct with one field per rule."""
    return _with_votes(
        docs.select("doc_id", col("text").cast("string")), ["doc_id"], rules
    )


def _with_votes(
    texts: DataFrame, passthrough_cols: Sequence[str], rules: Sequence[Rule]
) -> DataFrame:
    outcome_counts = [
        1 + (rule.bad != "false") + (rule.good != "false") for rule in rules
    ]
    if not rules or np.prod(outcome_counts, dtype=float) > _MAX_VOTE_PATTERNS:
        raise ParameterError(
            f"rules must allow from 1 to {_MAX_VOTE_PATTERNS} patterns of votes"
        )
    stats_df = map_batches(
        texts,
        lambda batch: text_statistics(Words.of(batch["text"])),
        passthrough_cols,
        ", ".join(f"{name} long" for name in STATISTICS),
    )
    return stats_df.withColumn(
        "votes", struct(*(rule.vote().alias(rule.name) for rule in rules))
    )


def fit_label_model(votes_df: DataFrame, tolerance: float = 1e-7) -> LabelModel:
    """Fit the label model to the ``votes`` of all rows with EM, assuming independent rule errors.

    Vote pattern counts are sufficient statistics for the model, so Spark aggregates them in one
    pass and the EM iterations use only those counts.
    """
    rule_names = votes_df.schema["votes"].dataType.names
    patterns = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.array([row["votes"] for row in patterns], float).reshape(
        -1, len(rule_names)
    )
    counts = np.array([row["count"] for row in patterns], float)

    def smooth_rate(successes, trials):
        return (successes + _PRIOR_ACCURACY * _PRIOR_VOTES) / (trials + _PRIOR_VOTES)

    good_share = _PRIOR_ACCURACY
    accuracies = np.full(len(rule_names), _PRIOR_ACCURACY)
    while True:
        prev_params = np.append(accuracies, good_share)
        expected_good = counts / (
            1 + np.exp(-_logit(good_share) - votes @ _logit(accuracies))
        )
        expected_correct = expected_good @ (votes > 0) + (counts - expected_good) @ (
            votes < 0
        )
        accuracies = np.clip(
            smooth_rate(expected_correct, counts @ (votes != 0)), *_ACCURACY_RANGE
        )
        good_share = np.clip(
            smooth_rate(expected_good.sum(), counts.sum()), *_GOOD_SHARE_RANGE
        )
        if np.abs(np.append(accuracies, good_share) - prev_params).max() <= tolerance:
            return LabelModel(
                float(good_share),
                dict(zip(rule_names, accuracies.tolist(), strict=True)),
            )


def score_documents(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    threshold: float = 0.5,
    base_failure: str = BASE_FAILURE_CONDITION,
    model: LabelModel | None = None,
) -> DataFrame:
    """Return the :func:`compute_rule_votes` columns plus ``quality``, ``base_failed`` and ``kept``.

    ``quality`` is the posterior under ``model``, which is fitted to ``docs`` if not provided. A
    document is kept if ``quality >= threshold`` and ``base_failure`` is false.

    Null and empty texts have all-zero statistics, so they fail the base check. Every row is scored
    and included in the fit, even with a null or duplicate id. Other columns are ignored, and empty
    input returns an empty result.
    """
    votes_df = compute_rule_votes(docs, rules)
    if model is None:
        votes_df = Scratch(docs.sparkSession).store(votes_df)
        model = fit_label_model(votes_df)
    return _apply_label_model(votes_df, model, threshold, base_failure)


def _apply_label_model(
    votes_df: DataFrame, model: LabelModel, threshold: float, base_failure: str
) -> DataFrame:
    scored_df = votes_df.withColumns(
        {"quality": model.posterior(col("votes")), "base_failed": expr(base_failure)}
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= threshold)
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    threshold: float = 0.5,
    base_failure: str = BASE_FAILURE_CONDITION,
    model: LabelModel | None = None,
) -> DataFrame:
    """Return the rows that :func:`score_documents` marks as kept, preserving all input columns.

    The rules are evaluated once for fitting and again for filtering, so that the filter is a narrow
    transformation and no text is shuffled or materialized. If ``model`` is provided, ``docs`` is
    scanned only once and may be a streaming DataFrame.
    """
    if model is None:
        model = fit_label_model(compute_rule_votes(docs, rules))
    votes_df = _with_votes(
        docs.select(*pack_document_columns(docs)), ["text", "rest"], rules
    )
    return from_keyed_documents(
        _apply_label_model(votes_df, model, threshold, base_failure).filter("kept"),
        docs.columns,
    )
