"""Unsupervised probabilistic record linkage, following Fellegi and Sunter (1969).

Each field is weighted by how much more likely its agreement level is for a match (the m probability) than for a
non-match (the u probability). The u probabilities are computed exactly from value frequencies. The m probabilities
are estimated by expectation maximization (EM) over the candidate pairs, which Spark first aggregates to a count
per agreement pattern: at most 1,296 rows, regardless of the number of customers.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    count,
    expr,
    inline,
    isnull,
    lit,
    regexp_replace,
    struct,
    upper,
    when,
)

from refinery.functions.text import UNKNOWN, normalize_code, null_if_empty
from refinery.identity.duplicates import PERSON_COLUMNS, with_normalized_person_columns
from refinery.operators.joins import SkewProfile, lookup
from refinery.operators.similarity import (
    filter_shared_blocks,
    find_prefix_pairs,
    find_similar_pairs,
    split_by_shared_block,
    within_one_edit,
)
from refinery.session import create_local_df, materialize, run_concurrently, union_all

SAME = "same"
CLOSE = "close"
DIFFERENT = "different"
NAME_FIELDS = ("first_name", "last_name")
MATCH_FIELDS = (*NAME_FIELDS, "key", "birth_date", "gender", "country")
AGREEMENT_LEVELS = {
    field: (SAME, CLOSE, DIFFERENT) if field in NAME_FIELDS else (SAME, DIFFERENT)
    for field in MATCH_FIELDS
}

# These fields are joined from the ERP by key, so they are not independent evidence when the keys match.
KEY_DEPENDENT_FIELDS = ("birth_date", "country")

PROFILE_FIELDS = tuple(field for field in MATCH_FIELDS if field != "key")

# Each rule lists exact-match fields and two fuzzy-match fields. The fuzzy fields must both be within one edit, or one
# must be equal and the other truncated or missing. Every field is allowed to differ under at least one rule.
BLOCKING_RULES = (
    (("birth_date",), ("last_name", "first_name")),
    (("key",), ("last_name", "first_name")),
    (("first_name", "last_name", "country"), ("birth_date", "gender")),
)
# Profiles that share any of these blocking keys are always compared, so one name may differ completely.
UNCAPPED_BLOCKING_KEYS = tuple(
    (anchor, name) for anchor in ("birth_date", "key") for name in NAME_FIELDS
)

SMOOTHING = 0.5
MAX_ITERATIONS = 200
TOLERANCE = 1e-6

LevelProbabilities = Mapping[tuple[str, str], float]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MatchModel:
    """The m (`if_one`) and u (`if_two`) probabilities per field and agreement level, and the prior match odds."""

    if_one: LevelProbabilities
    if_two: LevelProbabilities
    prior_odds: float

    def weight(self, field: str, level: str | None) -> float:
        """Return the match weight in bits, log2(m / u). Missing values have zero weight."""
        return (
            math.log2(self.if_one[field, level] / self.if_two[field, level])
            if level
            else 0.0
        )

    def probability(self, levels: Row) -> float:
        odds = self.prior_odds * 2 ** sum(
            self.weight(field, levels[field]) for field in MATCH_FIELDS
        )
        return odds / (1 + odds)

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add `match_weight`, `match_probability` and `is_match` to compared pairs."""
        weight = sum(
            when(col(field) == level, self.weight(field, level)).otherwise(0.0)
            for field, level in self.if_one
        )
        probability = 1 / (1 + F.pow(2.0, -col("match_weight")) / self.prior_odds)
        scored = pairs.withColumn("match_weight", weight).withColumn(
            "match_probability", probability
        )
        return scored.withColumn("is_match", col("match_probability") >= 0.5)

    def describe(self, spark: SparkSession) -> DataFrame:
        rows = [
            (*key, self.if_one[key], self.if_two[key], self.weight(*key))
            for key in self.if_one
        ]
        schema = "field string, level string, chance_if_one double, chance_if_two double, weight double"
        return create_local_df(spark, rows, schema)


def fit_match_model(profiles: DataFrame) -> tuple[MatchModel, DataFrame]:
    """Fit a model to customer profiles and return it with the candidate pairs and their agreement levels."""
    customers = materialize(
        _with_profile_group_ids(materialize(_normalize_profiles(profiles)))
    )
    pairs, u_probabilities, n_customers = run_concurrently(
        customers.sparkSession,
        [
            lambda: materialize(
                _compare_pairs(_generate_candidate_pairs(customers), customers)
            ),
            lambda: _estimate_u_probabilities(customers),
            customers.count,
        ],
    )
    patterns = sorted(
        pairs.groupBy(*MATCH_FIELDS).agg(count("*").alias("n")).collect(), key=str
    )
    return _fit_em(patterns, u_probabilities, math.comb(n_customers, 2)), pairs


def _normalize_profiles(profiles: DataFrame) -> DataFrame:
    labels = {
        name: when(col(name) != UNKNOWN, upper(name)) for name in ("gender", "country")
    }
    profiles = profiles.withColumns(
        {name: _normalize_name(name) for name in ("cst_firstname", "cst_lastname")}
    )
    customers = with_normalized_person_columns(profiles).withColumns(
        {"key": null_if_empty(normalize_code("cst_key")), **labels}
    )
    return customers.select(
        "cst_id", *(col(field).cast("string") for field in MATCH_FIELDS)
    )


def _normalize_name(column: str) -> Column:
    """Strip quotes from a name, then collapse and trim whitespace. Internal apostrophes are preserved."""
    collapsed = regexp_replace(regexp_replace(column, '["“”„«»]', ""), r"[\h\v]+", " ")
    return btrim(collapsed, lit(" '‘’"))


def _with_profile_group_ids(customers: DataFrame) -> DataFrame:
    """Add `group_id`, the lowest id with equal `PROFILE_FIELDS`, and `record_id`, the lowest that also shares the key.

    A profile with no complete blocking key is too sparse to group on, so it is also grouped by customer key, or by
    id if the key is null.
    """
    has_blocking_key = coalesce(
        *(
            concat(*exact_fields)
            for exact_fields, _ in BLOCKING_RULES
            if "key" not in exact_fields
        )
    ).isNotNull()
    by_key = when(~has_blocking_key, col("key")).alias("by_key")
    by_id = when(~has_blocking_key & isnull("key"), col("cst_id")).alias("by_id")
    customers, singletons = split_by_shared_block(
        customers.withColumn("profile", struct(*PROFILE_FIELDS, by_key, by_id)),
        ["profile"],
    )
    records = materialize(
        customers.groupBy("profile", "key").agg(F.min("cst_id").alias("record_id"))
    )
    records = lookup(
        records,
        records.groupBy("profile").agg(F.min("record_id").alias("group_id")),
        ["profile"],
    )
    singletons = singletons.withColumns(
        {"record_id": col("cst_id"), "group_id": col("cst_id")}
    )
    return (
        lookup(customers, records, ["profile", "key"], nulls_match=True)
        .unionByName(singletons)
        .drop("profile")
    )


def _generate_candidate_pairs(customers: DataFrame) -> DataFrame:
    """Return candidate id pairs: distinct profiles that share a block, and each group member with its representative.

    Group members can differ only by key, so any other pair would repeat one of these comparisons. `BLOCKING_RULES`
    match distinct spellings by edit distance and prefix, so they yield few pairs per profile even for common values.
    """
    membership_pairs = customers.selectExpr(
        "stack(2, cst_id, record_id, record_id, group_id) AS (one, other)"
    )
    block_entries = [
        struct(
            when(
                concat(*exact_fields).isNotNull(),
                array(lit(str(rule_index)), *exact_fields),
            ).alias("block"),
            *(
                coalesce(field, lit("")).alias(name)
                for field, name in zip(fuzzy_fields, ("major", "minor"))
            ),
            col("record_id" if "key" in exact_fields else "group_id").alias("id"),
        )
        for rule_index, (exact_fields, fuzzy_fields) in enumerate(BLOCKING_RULES)
    ]
    assignments = _assign_blocks(customers, block_entries)
    spellings = materialize(assignments.drop("id").distinct())
    spelling_struct = struct("block", "major", "minor")
    exact_matches = (
        assignments.groupBy(spelling_struct.alias("a"))
        .count()
        .filter("count > 1")
        .selectExpr("a", "a AS b")
    )
    spelling_pairs = union_all(
        [
            exact_matches,
            find_similar_pairs(spellings, ["block"], ["major", "minor"], swaps=True),
            find_prefix_pairs(spellings, ["block", "major"], "minor"),
            find_prefix_pairs(spellings, ["block", "minor"], "major"),
        ]
    )
    pairs = spelling_pairs = materialize(spelling_pairs)
    for side, id_col in (("a", "one"), ("b", "other")):
        ids = assignments.select(spelling_struct.alias(side), col("id").alias(id_col))
        pairs = lookup(pairs, ids, [side], skew=SkewProfile(spelling_pairs, [side]))
    pairs = union_all(
        [
            pairs.select("one", "other"),
            _generate_uncapped_pairs(customers),
            membership_pairs,
        ]
    ).filter("one != other")
    return pairs.selectExpr(
        "least(one, other) AS cst_id_a", "greatest(one, other) AS cst_id_b"
    ).distinct()


def _generate_uncapped_pairs(customers: DataFrame) -> DataFrame:
    """Return all pairs of distinct profiles that share any of `UNCAPPED_BLOCKING_KEYS`, regardless of block size."""
    block_entries = [
        struct(
            when(
                concat(*exact_fields).isNotNull(),
                array(lit(str(rule_index)), *exact_fields),
            ).alias("block"),
            col("record_id" if "key" in exact_fields else "group_id").alias("one"),
        )
        for rule_index, exact_fields in enumerate(UNCAPPED_BLOCKING_KEYS)
    ]
    assignments = _assign_blocks(customers, block_entries)
    other_assignments = assignments.withColumnRenamed("one", "other")
    return lookup(
        assignments,
        other_assignments,
        ["block"],
        "inner",
        condition=expr("one < other"),
    ).select("one", "other")


def _assign_blocks(customers: DataFrame, block_entries: Sequence[Column]) -> DataFrame:
    """Explode and deduplicate `block_entries`. Most blocks are singletons, which yield no pairs and are dropped."""
    assignments = customers.select(inline(array(*block_entries))).filter(
        "block IS NOT NULL"
    )
    return materialize(filter_shared_blocks(assignments, ["block"]).distinct())


def _compare_pairs(pairs: DataFrame, customers: DataFrame) -> DataFrame:
    id_pairs = pairs = materialize(pairs)
    for side in ("a", "b"):
        records = customers.select(
            col("cst_id").alias(f"cst_id_{side}"),
            struct("group_id", *MATCH_FIELDS).alias(side),
        )
        pairs = lookup(
            pairs,
            records,
            [f"cst_id_{side}"],
            skew=SkewProfile(id_pairs, [f"cst_id_{side}"]),
        )
    group_id_cols = [
        col(f"{side}.group_id").alias(f"group_id_{side}") for side in ("a", "b")
    ]
    return pairs.select(
        *id_pairs.columns,
        *group_id_cols,
        *(_agreement_level(field).alias(field) for field in MATCH_FIELDS),
    )


def _agreement_level(field: str) -> Column:
    a, b = col(f"a.{field}"), col(f"b.{field}")
    level = when(a == b, SAME)
    if field in NAME_FIELDS:
        level = level.when(
            expr(within_one_edit(f"a.{field}", f"b.{field}", swaps=True)), CLOSE
        )
    level = level.when(a != b, DIFFERENT)
    return (
        when(expr("a.key = b.key"), None).otherwise(level)
        if field in KEY_DEPENDENT_FIELDS
        else level
    )


def _estimate_u_probabilities(customers: DataFrame) -> LevelProbabilities:
    """Compute the fraction of all customer pairs at each level from value counts, without enumerating the pairs."""
    value_counts = (
        customers.unpivot([], list(MATCH_FIELDS), "field", "value")
        .dropna()
        .groupBy("field", "value")
        .count()
    )
    exact_counts = value_counts.groupBy("field").agg(
        F.sum("count"), expr("sum(double(count) * (count - 1) / 2)")
    )
    close_pairs = find_similar_pairs(
        value_counts.filter(col("field").isin(*NAME_FIELDS)),
        ["field"],
        ["value"],
        swaps=True,
    )
    n_close = dict(
        close_pairs.groupBy("a.field")
        .agg(expr("sum(double(a.count) * b.count)"))
        .collect()
    )

    n_pairs = defaultdict(float)
    for field, n_non_null, n_same in exact_counts.collect():
        n_pairs[field, SAME], n_pairs[field, CLOSE] = n_same, n_close.get(field, 0)
        n_pairs[field, DIFFERENT] = (
            math.comb(n_non_null, 2) - n_same - n_pairs[field, CLOSE]
        )
    return _counts_to_probabilities(n_pairs)


def _counts_to_probabilities(
    counts: defaultdict[tuple[str, str], float],
) -> LevelProbabilities:
    totals = {
        field: sum(
            counts[field, level] + SMOOTHING for level in AGREEMENT_LEVELS[field]
        )
        for field in MATCH_FIELDS
    }
    return {
        (field, level): (counts[field, level] + SMOOTHING) / totals[field]
        for field in MATCH_FIELDS
        for level in AGREEMENT_LEVELS[field]
    }


def _fit_em(
    patterns: Sequence[Row], u_probabilities: LevelProbabilities, n_pairs: int
) -> MatchModel:
    """Run EM, seeded with pairs that are equal or close on all `PERSON_COLUMNS`. Non-candidates are non-matches."""
    posteriors = [
        float(all(pattern[field] in (SAME, CLOSE) for field in PERSON_COLUMNS))
        for pattern in patterns
    ]
    for _ in range(MAX_ITERATIONS):
        counts, n_matches = defaultdict(float), 0.0
        for pattern, posterior in zip(patterns, posteriors):
            n_matches += posterior * pattern.n
            for field in MATCH_FIELDS:
                counts[field, pattern[field]] += posterior * pattern.n
        prior_odds = (n_matches + SMOOTHING) / (n_pairs - n_matches + SMOOTHING)
        model = MatchModel(
            _counts_to_probabilities(counts), u_probabilities, prior_odds
        )
        previous_posteriors, posteriors = posteriors, [
            model.probability(pattern) for pattern in patterns
        ]
        if all(
            abs(current - previous) < TOLERANCE
            for current, previous in zip(posteriors, previous_posteriors)
        ):
            break
    else:
        log.warning(
            "The matching model was still changing after %d iterations", MAX_ITERATIONS
        )
    return model
